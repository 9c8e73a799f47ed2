-- Prenatal visits over intake visits per site in [{start}, {end}), ALL from sums.
WITH svc AS (SELECT DISTINCT code, subcategory FROM codebook
             WHERE code_system = 'service' AND subcategory IN ('prenatal_intake', 'prenatal_followup')),
v AS (
  SELECT * FROM (
    SELECT e.encounter_id, e.site_code, s.subcategory,
      row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.loaded_at DESC, e.dx_code DESC NULLS LAST, e.site_code DESC NULLS LAST,
                                                        e.clinician_id DESC NULLS LAST, e.patient_id DESC NULLS LAST, e.ts DESC NULLS LAST) AS rn
    FROM encounters e JOIN svc s ON s.code = e.service_code
    WHERE e.ts >= TIMESTAMP '{start}' AND e.ts < TIMESTAMP '{end}') WHERE rn = 1
),
s AS (SELECT site_code, count(*) AS pv, count(*) FILTER (WHERE subcategory = 'prenatal_intake') AS iv FROM v GROUP BY 1),
u AS (SELECT * FROM s UNION ALL SELECT 'ALL', sum(pv), sum(iv) FROM s)
SELECT site_code, CAST(pv AS BIGINT) AS prenatal_visits, CAST(iv AS BIGINT) AS intake_visits,
  CASE WHEN iv = 0 THEN NULL ELSE pv / iv END AS ratio
FROM u
