-- Screening coverage per site and ALL at {period}, with the adult population.
WITH rows_ AS ({screening}),
adults AS (
  SELECT site_code, count(DISTINCT trim(patient_id)) AS n FROM roster
  WHERE period = DATE '{period}' AND birth_date IS NOT NULL
    AND year(period) - year(birth_date)
        - CASE WHEN month(period) < month(birth_date)
                 OR (month(period) = month(birth_date) AND day(period) < day(birth_date)) THEN 1 ELSE 0 END >= 18
  GROUP BY site_code
),
s AS (
  SELECT r.site_code, count(*) AS patients, sum(creatinine) AS creatinine, sum(urinalysis) AS urinalysis,
         sum(microalbumin) AS microalbumin, sum(all_three) AS all_three,
         coalesce(max(a.n), 0) AS adult_population
  FROM rows_ r LEFT JOIN adults a ON a.site_code = r.site_code GROUP BY r.site_code
)
SELECT DATE '{period}' AS period, site_code, CAST(patients AS BIGINT) AS patients, CAST(creatinine AS BIGINT) AS creatinine,
       CAST(urinalysis AS BIGINT) AS urinalysis, CAST(microalbumin AS BIGINT) AS microalbumin,
       CAST(all_three AS BIGINT) AS all_three, CAST(adult_population AS BIGINT) AS adult_population FROM s
UNION ALL
SELECT DATE '{period}', 'ALL', CAST(sum(patients) AS BIGINT), CAST(sum(creatinine) AS BIGINT), CAST(sum(urinalysis) AS BIGINT),
       CAST(sum(microalbumin) AS BIGINT), CAST(sum(all_three) AS BIGINT), CAST(sum(adult_population) AS BIGINT) FROM s
