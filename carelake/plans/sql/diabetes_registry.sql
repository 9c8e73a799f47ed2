-- Diabetic registry at {period}: M = {m}, N = {n}; windows reach back 211 days ({m211}) and 365 days ({m365}).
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
  SELECT patient_id, site_code, nullif(phone, '') AS phone, nullif(email, '') AS email FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id
      ORDER BY site_code NULLS FIRST, age NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS rn
    FROM coh_rows) WHERE rn = 1
),
prev AS (SELECT DISTINCT trim(patient_id) AS patient_id FROM roster WHERE period = DATE '{previous}' AND sw_diabetes = 1),
grp AS (SELECT DISTINCT lower(trim(code)) AS k, category FROM codebook WHERE code_system = 'lab_test'),
recent AS (
  SELECT DISTINCT trim(l.patient_id) AS patient_id
  FROM lab_results l JOIN grp g ON g.k = lower(trim(l.test)) AND g.category = 'HBA1C'
  WHERE l.validated_at >= TIMESTAMP '{m211}' AND l.validated_at < TIMESTAMP '{n}'
),
ctl AS ({control}),
svc AS (SELECT DISTINCT code, subcategory, role, remote FROM codebook WHERE code_system = 'service'),
cv AS (
  SELECT * FROM (
    SELECT e.encounter_id, trim(e.patient_id) AS patient_id, e.ts, s.role, s.remote,
      row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.loaded_at DESC, e.dx_code DESC NULLS LAST, e.site_code DESC NULLS LAST,
                                                        e.clinician_id DESC NULLS LAST, e.patient_id DESC NULLS LAST, e.ts DESC NULLS LAST) AS rn
    FROM encounters e JOIN svc s ON s.code = e.service_code AND s.subcategory = 'chronic'
    WHERE e.ts >= TIMESTAMP '{m365}' AND e.ts < TIMESTAMP '{n}') WHERE rn = 1
),
hosp AS (
  SELECT trim(patient_id) AS patient_id,
    max(CASE WHEN kind = 'hospital' THEN 1 ELSE 0 END) AS admitted,
    max(CASE WHEN kind = 'emergency' THEN 1 ELSE 0 END) AS emergency
  FROM admissions WHERE admitted_at >= TIMESTAMP '{m}' AND admitted_at < TIMESTAMP '{n}' GROUP BY 1
)
SELECT DATE '{period}' AS period, coh.patient_id, coh.site_code,
  CAST(CASE WHEN coh.patient_id IN (SELECT patient_id FROM prev) THEN 0 ELSE 1 END AS INTEGER) AS is_new,
  CAST(CASE WHEN coh.patient_id IN (SELECT patient_id FROM recent) THEN 1 ELSE 0 END AS INTEGER) AS hba1c_recent,
  CAST(coalesce((SELECT max(controlled) FROM ctl WHERE ctl.patient_id = coh.patient_id), 0) AS INTEGER) AS controlled,
  CAST(EXISTS (SELECT 1 FROM cv WHERE cv.patient_id = coh.patient_id AND cv.ts > TIMESTAMP '{m211}'
                AND cv.ts < TIMESTAMP '{m}') AS INTEGER) AS visit_recent,
  (SELECT count(*) FROM cv WHERE cv.patient_id = coh.patient_id AND cv.role = 'nurse'
     AND cv.ts >= TIMESTAMP '{m}' AND cv.ts < TIMESTAMP '{n}') AS nurse_month,
  (SELECT count(*) FROM cv WHERE cv.patient_id = coh.patient_id AND cv.role = 'physician'
     AND cv.ts >= TIMESTAMP '{m}' AND cv.ts < TIMESTAMP '{n}') AS physician_month,
  (SELECT count(*) FROM cv WHERE cv.patient_id = coh.patient_id AND cv.role = 'nurse'
     AND cv.ts >= TIMESTAMP '{m365}' AND cv.ts < TIMESTAMP '{n}') AS nurse_year,
  (SELECT count(*) FROM cv WHERE cv.patient_id = coh.patient_id AND cv.role = 'physician'
     AND cv.ts >= TIMESTAMP '{m365}' AND cv.ts < TIMESTAMP '{n}') AS physician_year,
  CAST(coalesce(hosp.admitted, 0) AS INTEGER) AS admitted,
  CAST(coalesce(hosp.emergency, 0) AS INTEGER) AS emergency,
  coh.phone, coh.email
FROM coh LEFT JOIN hosp ON hosp.patient_id = coh.patient_id
