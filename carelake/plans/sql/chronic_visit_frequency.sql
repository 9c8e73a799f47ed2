-- Chronic-programme visits per month, site and clinician by role, with ALL per month.
WITH svc AS (SELECT DISTINCT code, subcategory, role FROM codebook WHERE code_system = 'service'),
cv AS (
  SELECT * FROM (
    SELECT e.encounter_id, e.ts, e.site_code, e.clinician_id, s.role,
      row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.loaded_at DESC, e.dx_code DESC NULLS LAST, e.site_code DESC NULLS LAST,
                                                        e.clinician_id DESC NULLS LAST, e.patient_id DESC NULLS LAST, e.ts DESC NULLS LAST) AS rn
    FROM encounters e JOIN svc s ON s.code = e.service_code AND s.subcategory = 'chronic') WHERE rn = 1
),
names AS (
  SELECT clinician_id,
    trim(regexp_replace(translate(upper(clinician_name), 'ÁÉÍÓÚÜÀÈÌÒÙ', 'AEIOUUAEIOU'), '\s+', ' ', 'g')) AS clinician_name
  FROM (SELECT clinician_id, clinician_name,
          row_number() OVER (PARTITION BY clinician_id ORDER BY loaded_at DESC, clinician_name DESC) AS rn
        FROM encounters) WHERE rn = 1
),
g AS (
  SELECT make_date(year(ts), month(ts), 15) AS period, site_code, clinician_id,
    count(*) FILTER (WHERE role = 'nurse') AS nurse_visits,
    count(*) FILTER (WHERE role = 'physician') AS physician_visits,
    count(*) AS visits
  FROM cv GROUP BY 1, 2, 3
)
SELECT g.period, g.site_code, g.clinician_id, n.clinician_name, g.nurse_visits, g.physician_visits, g.visits
FROM g LEFT JOIN names n ON n.clinician_id = g.clinician_id
UNION ALL
SELECT period, 'ALL', 'ALL', 'ALL', CAST(sum(nurse_visits) AS BIGINT), CAST(sum(physician_visits) AS BIGINT),
       CAST(sum(visits) AS BIGINT)
FROM g GROUP BY period
