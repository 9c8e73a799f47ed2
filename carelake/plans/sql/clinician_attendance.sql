-- Visits (once per encounter id) per month, site and clinician, with ALL sites per clinician and month.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC, dx_code DESC NULLS LAST, site_code DESC NULLS LAST,
                                                        clinician_id DESC NULLS LAST, patient_id DESC NULLS LAST, ts DESC NULLS LAST) AS rn
                 FROM encounters) WHERE rn = 1
),
g AS (SELECT make_date(year(ts), month(ts), 15) AS period, site_code, clinician_id, count(*) AS visits FROM v GROUP BY 1, 2, 3),
names AS (
  SELECT period, clinician_id, upper(trim(clinician_name)) AS clinician_name FROM (
    SELECT make_date(year(ts), month(ts), 15) AS period, clinician_id, clinician_name,
      row_number() OVER (PARTITION BY make_date(year(ts), month(ts), 15), clinician_id
                         ORDER BY loaded_at DESC, clinician_name DESC) AS rn
    FROM encounters) WHERE rn = 1
),
u AS (
  SELECT period, site_code, clinician_id, visits FROM g
  UNION ALL
  SELECT period, 'ALL', clinician_id, sum(visits) FROM g GROUP BY period, clinician_id
)
SELECT u.period, u.site_code, u.clinician_id, n.clinician_name, CAST(u.visits AS BIGINT) AS visits
FROM u LEFT JOIN names n ON n.period = u.period AND n.clinician_id = u.clinician_id
