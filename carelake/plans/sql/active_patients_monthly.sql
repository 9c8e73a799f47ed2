-- Distinct identified patients and patient-days per month and site, plus ALL per month.
WITH v AS (
  SELECT DISTINCT trim(patient_id) AS pid, site_code, make_date(year(ts), month(ts), 15) AS period, CAST(ts AS DATE) AS d
  FROM encounters WHERE regexp_full_match(trim(patient_id), '[0-9]+') AND trim(patient_id) <> '999999999'
)
SELECT period, site_code, count(DISTINCT pid) AS patients, count(DISTINCT pid || '|' || CAST(d AS VARCHAR)) AS visit_days
FROM v GROUP BY period, site_code
UNION ALL
SELECT period, 'ALL', count(DISTINCT pid), count(DISTINCT pid || '|' || CAST(d AS VARCHAR)) FROM v GROUP BY period
