-- Prenatal visits per month, site and programme line, with ALL sites per line.
WITH svc AS (SELECT DISTINCT code, subcategory, remote FROM codebook
             WHERE code_system = 'service' AND subcategory IN ('prenatal_intake', 'prenatal_followup')),
v AS (
  SELECT * FROM (
    SELECT e.encounter_id, e.ts, e.site_code, s.subcategory, s.remote,
      row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.loaded_at DESC, e.dx_code DESC NULLS LAST, e.site_code DESC NULLS LAST,
                                                        e.clinician_id DESC NULLS LAST, e.patient_id DESC NULLS LAST, e.ts DESC NULLS LAST) AS rn
    FROM encounters e JOIN svc s ON s.code = e.service_code) WHERE rn = 1
),
g AS (
  SELECT make_date(year(ts), month(ts), 15) AS period, site_code,
    (CASE WHEN subcategory = 'prenatal_intake' THEN 'intake' ELSE 'followup' END)
      || (CASE WHEN remote = 1 THEN '_remote' ELSE '_in_person' END) AS programme,
    count(*) AS visits
  FROM v GROUP BY 1, 2, 3
)
SELECT period, site_code, programme, CAST(visits AS BIGINT) AS visits FROM g
UNION ALL
SELECT period, 'ALL', programme, CAST(sum(visits) AS BIGINT) FROM g GROUP BY period, programme
