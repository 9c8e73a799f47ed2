-- Hypertensive registry at {period}: programme visit in ({m211}, {m}], hospital use in [{m}, {n}).
WITH coh_rows AS (
  SELECT trim(patient_id) AS patient_id, site_code,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(period) - year(birth_date)
              - CASE WHEN month(period) < month(birth_date)
                       OR (month(period) = month(birth_date) AND day(period) < day(birth_date))
                     THEN 1 ELSE 0 END END AS age,
    trim(phone) AS phone, trim(email) AS email
  FROM roster WHERE period = DATE '{period}' AND sw_hypertension = 1
),
coh AS (
  SELECT patient_id, site_code, nullif(phone, '') AS phone, nullif(email, '') AS email FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
      ORDER BY site_code NULLS FIRST, age NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS rn
    FROM coh_rows) WHERE rn = 1
),
svc AS (SELECT DISTINCT code, subcategory FROM codebook WHERE code_system = 'service'),
cv AS (
  SELECT DISTINCT trim(e.patient_id) AS patient_id
  FROM encounters e JOIN svc s ON s.code = e.service_code AND s.subcategory = 'chronic'
  WHERE e.ts > TIMESTAMP '{m211}' AND e.ts <= TIMESTAMP '{m}'
),
adm AS (
  SELECT DISTINCT trim(patient_id) AS patient_id, kind FROM admissions
  WHERE admitted_at >= TIMESTAMP '{m}' AND admitted_at < TIMESTAMP '{n}'
)
SELECT DATE '{period}' AS period, coh.patient_id, coh.site_code,
  CAST(coh.patient_id IN (SELECT patient_id FROM cv) AS INTEGER) AS visit_recent,
  CAST(coh.patient_id IN (SELECT patient_id FROM adm WHERE kind = 'hospital') AS INTEGER) AS admitted,
  CAST(coh.patient_id IN (SELECT patient_id FROM adm WHERE kind = 'emergency') AS INTEGER) AS emergency,
  coh.phone, coh.email
FROM coh
