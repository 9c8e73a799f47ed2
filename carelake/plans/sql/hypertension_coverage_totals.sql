-- Hypertensive registry totals per site and ALL at {period}.
WITH reg AS ({registry}),
s AS (
  SELECT site_code, count(*) AS patients,
    count(*) FILTER (WHERE visit_recent = 1) AS covered, count(*) FILTER (WHERE visit_recent = 0) AS uncovered,
    sum(CASE WHEN visit_recent = 1 THEN admitted ELSE 0 END) AS admitted_covered,
    sum(CASE WHEN visit_recent = 0 THEN admitted ELSE 0 END) AS admitted_uncovered,
    sum(CASE WHEN visit_recent = 1 THEN emergency ELSE 0 END) AS emergency_covered,
    sum(CASE WHEN visit_recent = 0 THEN emergency ELSE 0 END) AS emergency_uncovered
  FROM reg GROUP BY site_code
),
u AS (
  SELECT * FROM s
  UNION ALL
  SELECT 'ALL', sum(patients), sum(covered), sum(uncovered), sum(admitted_covered), sum(admitted_uncovered),
    sum(emergency_covered), sum(emergency_uncovered) FROM s
)
SELECT DATE '{period}' AS period, site_code, CAST(patients AS BIGINT) AS patients, CAST(covered AS BIGINT) AS covered,
  CAST(uncovered AS BIGINT) AS uncovered, CAST(admitted_covered AS BIGINT) AS admitted_covered,
  CAST(admitted_uncovered AS BIGINT) AS admitted_uncovered, CAST(emergency_covered AS BIGINT) AS emergency_covered,
  CAST(emergency_uncovered AS BIGINT) AS emergency_uncovered
FROM u
