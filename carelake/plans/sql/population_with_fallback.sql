-- Members per site for {period}, or for {previous} restamped when {period} has no rows.
WITH src AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM roster WHERE period = DATE '{period}')
              THEN DATE '{period}' ELSE DATE '{previous}' END AS sp
)
SELECT DATE '{period}' AS period, site_code, CAST(count(DISTINCT trim(patient_id)) AS BIGINT) AS members,
       sp AS source_period
FROM roster, src WHERE period = sp GROUP BY site_code, sp
