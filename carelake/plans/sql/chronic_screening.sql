-- Screening tests in [{start}, {end}) of each diabetic or hypertensive member at {period}.
WITH coh_rows AS (
  SELECT trim(patient_id) AS patient_id, site_code,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(period) - year(birth_date)
              - CASE WHEN month(period) < month(birth_date)
                       OR (month(period) = month(birth_date) AND day(period) < day(birth_date))
                     THEN 1 ELSE 0 END END AS age
  FROM roster WHERE period = DATE '{period}' AND (sw_diabetes = 1 OR sw_hypertension = 1)
),
coh AS (SELECT patient_id, min(site_code) AS site_code FROM coh_rows GROUP BY patient_id),
flags AS (
  SELECT trim(patient_id) AS patient_id,
    CAST(max(CASE WHEN sw_diabetes = 1 THEN 1 ELSE 0 END) AS INTEGER) AS diabetes,
    CAST(max(CASE WHEN sw_hypertension = 1 THEN 1 ELSE 0 END) AS INTEGER) AS hypertension
  FROM roster WHERE period = DATE '{period}' GROUP BY 1
),
grp AS (SELECT DISTINCT lower(trim(code)) AS k, category FROM codebook WHERE code_system = 'lab_test'),
t AS (
  SELECT DISTINCT trim(l.patient_id) AS patient_id, g.category
  FROM lab_results l JOIN grp g ON g.k = lower(trim(l.test))
  WHERE l.validated_at >= TIMESTAMP '{start}' AND l.validated_at < TIMESTAMP '{end}'
),
r AS (
  SELECT coh.patient_id, coh.site_code, flags.diabetes, flags.hypertension,
    CAST(EXISTS (SELECT 1 FROM t WHERE t.patient_id = coh.patient_id AND t.category = 'CREATININE') AS INTEGER) AS creatinine,
    CAST(EXISTS (SELECT 1 FROM t WHERE t.patient_id = coh.patient_id AND t.category = 'URINALYSIS') AS INTEGER) AS urinalysis,
    CAST(EXISTS (SELECT 1 FROM t WHERE t.patient_id = coh.patient_id AND t.category = 'MICROALBUMIN') AS INTEGER) AS microalbumin
  FROM coh JOIN flags ON flags.patient_id = coh.patient_id
)
SELECT *, CAST(creatinine * urinalysis * microalbumin AS INTEGER) AS all_three FROM r
