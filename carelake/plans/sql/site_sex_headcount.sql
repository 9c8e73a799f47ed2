-- Members per (period, site) by sex; a patient whose rows disagree or lack a sex is unknown.
WITH per AS (
  SELECT period, site_code, trim(patient_id) AS pid,
    CASE WHEN bool_and(sex IS NOT NULL) AND count(DISTINCT upper(trim(sex))) = 1
         THEN max(upper(trim(sex))) END AS sx
  FROM roster GROUP BY 1, 2, 3
)
SELECT period, site_code,
  count(*) FILTER (WHERE sx = 'F') AS f,
  count(*) FILTER (WHERE sx = 'M') AS m,
  count(*) FILTER (WHERE sx IS NULL OR sx NOT IN ('F', 'M')) AS unknown,
  count(*) AS total
FROM per GROUP BY 1, 2
