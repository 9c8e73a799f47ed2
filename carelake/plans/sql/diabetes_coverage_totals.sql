-- Diabetic registry totals per site and ALL at {period}.
WITH reg AS ({registry}),
adults AS (
  SELECT site_code, count(DISTINCT trim(patient_id)) AS n FROM roster
  WHERE period = DATE '{period}' AND birth_date IS NOT NULL
    AND year(period) - year(birth_date)
        - CASE WHEN month(period) < month(birth_date)
                 OR (month(period) = month(birth_date) AND day(period) < day(birth_date)) THEN 1 ELSE 0 END >= 18
  GROUP BY site_code
),
s AS (
  SELECT r.site_code, count(*) AS patients, sum(is_new) AS new_patients, sum(hba1c_recent) AS tested,
    sum(controlled) AS controlled, sum(visit_recent) AS covered,
    sum(CASE WHEN controlled = 1 THEN nurse_month ELSE 0 END) AS controlled_nurse,
    sum(CASE WHEN controlled = 1 THEN physician_month ELSE 0 END) AS controlled_physician,
    sum(CASE WHEN visit_recent = 1 THEN admitted ELSE 0 END) AS admitted_covered,
    sum(CASE WHEN visit_recent = 0 THEN admitted ELSE 0 END) AS admitted_uncovered,
    sum(CASE WHEN visit_recent = 1 THEN emergency ELSE 0 END) AS emergency_covered,
    sum(CASE WHEN visit_recent = 0 THEN emergency ELSE 0 END) AS emergency_uncovered,
    coalesce(max(a.n), 0) AS adult_population
  FROM reg r LEFT JOIN adults a ON a.site_code = r.site_code GROUP BY r.site_code
),
u AS (
  SELECT * FROM s
  UNION ALL
  SELECT 'ALL', sum(patients), sum(new_patients), sum(tested), sum(controlled), sum(covered), sum(controlled_nurse),
    sum(controlled_physician), sum(admitted_covered), sum(admitted_uncovered), sum(emergency_covered),
    sum(emergency_uncovered), sum(adult_population) FROM s
)
SELECT DATE '{period}' AS period, site_code,
  CAST(patients AS BIGINT) AS patients, CAST(new_patients AS BIGINT) AS new_patients, CAST(tested AS BIGINT) AS tested,
  CAST(controlled AS BIGINT) AS controlled, CAST(covered AS BIGINT) AS covered,
  CAST(controlled_nurse AS BIGINT) AS controlled_nurse, CAST(controlled_physician AS BIGINT) AS controlled_physician,
  CAST(admitted_covered AS BIGINT) AS admitted_covered, CAST(admitted_uncovered AS BIGINT) AS admitted_uncovered,
  CAST(emergency_covered AS BIGINT) AS emergency_covered, CAST(emergency_uncovered AS BIGINT) AS emergency_uncovered,
  CAST(adult_population AS BIGINT) AS adult_population
FROM u
