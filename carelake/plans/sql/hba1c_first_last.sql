-- First and last HbA1c of every identified patient over all time.
WITH grp AS (SELECT DISTINCT lower(trim(code)) AS k, category FROM codebook WHERE code_system = 'lab_test'),
raw AS (
  SELECT trim(l.patient_id) AS patient_id, l.validated_at,
    CASE WHEN left(trim(l.result), 1) IN ('<', '>') THEN trim(substr(trim(l.result), 2)) ELSE trim(l.result) END AS txt
  FROM lab_results l JOIN grp g ON g.k = lower(trim(l.test)) AND g.category = 'HBA1C'
  WHERE trim(l.patient_id) <> '999999999'
),
v AS (
  SELECT DISTINCT patient_id, validated_at, TRY_CAST(txt AS DECIMAL(6, 2)) AS value FROM raw
  WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(txt AS DECIMAL(6, 2)) IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY patient_id ORDER BY validated_at, value) AS r1,
    row_number() OVER (PARTITION BY patient_id ORDER BY validated_at DESC, value DESC) AS r2,
    count(*) OVER (PARTITION BY patient_id) AS tests
  FROM v
)
SELECT f.patient_id, CAST(f.tests AS BIGINT) AS tests, f.value AS first_value, f.validated_at AS first_at,
       l.value AS last_value, l.validated_at AS last_at,
       CAST(f.value - l.value AS DECIMAL(7, 2)) AS change,
       CAST(floor((epoch(l.validated_at) - epoch(f.validated_at)) / 86400) AS BIGINT) AS days
FROM ranked f JOIN ranked l ON l.patient_id = f.patient_id AND l.r2 = 1
WHERE f.r1 = 1
