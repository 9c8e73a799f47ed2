-- Glycaemic control of each tested diabetic member at {period}, HbA1c in [{start}, {end}).
WITH coh_rows AS (
  SELECT trim(patient_id) AS patient_id, site_code,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(period) - year(birth_date)
              - CASE WHEN month(period) < month(birth_date)
                       OR (month(period) = month(birth_date) AND day(period) < day(birth_date))
                     THEN 1 ELSE 0 END END AS age,
    trim(phone) AS phone, trim(email) AS email
  FROM roster WHERE period = DATE '{period}' AND sw_diabetes = 1
),
coh AS (
  SELECT patient_id, site_code, age FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
      ORDER BY site_code NULLS FIRST, age NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS rn
    FROM coh_rows) WHERE rn = 1
),
grp AS (SELECT DISTINCT lower(trim(code)) AS k, category FROM codebook WHERE code_system = 'lab_test'),
raw AS (
  SELECT trim(l.patient_id) AS patient_id, l.validated_at,
    CASE WHEN left(trim(l.result), 1) IN ('<', '>') THEN trim(substr(trim(l.result), 2)) ELSE trim(l.result) END AS txt
  FROM lab_results l JOIN grp g ON g.k = lower(trim(l.test)) AND g.category = 'HBA1C'
  WHERE l.validated_at >= TIMESTAMP '{start}' AND l.validated_at < TIMESTAMP '{end}'
),
v AS (
  SELECT DISTINCT patient_id, validated_at, TRY_CAST(txt AS DECIMAL(6, 2)) AS value FROM raw
  WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(txt AS DECIMAL(6, 2)) IS NOT NULL
    AND patient_id IN (SELECT patient_id FROM coh)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY patient_id ORDER BY validated_at, value) AS r1,
    row_number() OVER (PARTITION BY patient_id ORDER BY validated_at DESC, value DESC) AS r2,
    count(*) OVER (PARTITION BY patient_id) AS tests
  FROM v
),
s AS (
  SELECT f.patient_id, f.tests, f.value AS first_value, f.validated_at AS first_at,
         l.value AS last_value, l.validated_at AS last_at,
         CAST(floor((epoch(l.validated_at) - epoch(f.validated_at)) / 86400) AS BIGINT) AS days
  FROM ranked f JOIN ranked l ON l.patient_id = f.patient_id AND l.r2 = 1
  WHERE f.r1 = 1
),
c AS (
  SELECT coh.patient_id, coh.site_code, coh.age, CAST(s.tests AS BIGINT) AS tests, s.first_value, s.first_at,
         s.last_value, s.last_at, s.days,
    CASE WHEN (coalesce(coh.age, 0) >= 65 AND s.last_value <= 8.00) OR (coalesce(coh.age, 0) < 65 AND s.last_value <= 7.00)
           THEN 'target'
         WHEN s.tests >= 2 AND s.days >= 335 AND (
              (s.first_value > 10 AND s.first_value - s.last_value >= 2.00)
           OR (s.first_value >= 8 AND s.first_value <= 10 AND s.first_value - s.last_value >= 1.00)
           OR (s.first_value < 8 AND s.first_value - s.last_value >= 0.50))
           THEN 'improved'
         ELSE 'uncontrolled' END AS control
  FROM coh JOIN s ON s.patient_id = coh.patient_id
)
SELECT *, CAST(CASE WHEN control = 'uncontrolled' THEN 0 ELSE 1 END AS INTEGER) AS controlled FROM c
