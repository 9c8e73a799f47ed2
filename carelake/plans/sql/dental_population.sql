-- Dental denominators per (period, site) between the periods {first} and {last}, plus ALL per period.
WITH m AS (
  SELECT period, site_code, trim(patient_id) AS pid,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(period) - year(birth_date)
              - CASE WHEN month(period) < month(birth_date)
                       OR (month(period) = month(birth_date) AND day(period) < day(birth_date))
                     THEN 1 ELSE 0 END END AS age
  FROM roster WHERE period BETWEEN DATE '{first}' AND DATE '{last}'
),
s AS (
  SELECT period, site_code,
    count(DISTINCT pid) AS members,
    count(DISTINCT pid) FILTER (WHERE age > 2) AS age_gt_2,
    count(DISTINCT pid) FILTER (WHERE age <= 4) AS age_le_4,
    count(DISTINCT pid) FILTER (WHERE age BETWEEN 5 AND 19) AS age_5_19,
    count(DISTINCT pid) FILTER (WHERE age BETWEEN 3 AND 15) AS age_3_15,
    count(DISTINCT pid) FILTER (WHERE age > 12) AS age_gt_12
  FROM m GROUP BY period, site_code
)
SELECT period, site_code, members, age_gt_2, age_le_4, age_5_19, age_3_15, age_gt_12 FROM s
UNION ALL
SELECT period, 'ALL', CAST(sum(members) AS BIGINT), CAST(sum(age_gt_2) AS BIGINT), CAST(sum(age_le_4) AS BIGINT),
       CAST(sum(age_5_19) AS BIGINT), CAST(sum(age_3_15) AS BIGINT), CAST(sum(age_gt_12) AS BIGINT)
FROM s GROUP BY period
