-- Diagnosis and prescriber of each distinct lab line from its authorisation, else from the line.
WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY test_code) AS rn FROM lab_lines) WHERE rn = 1),
a AS (
  SELECT authorization_no, patient_id, service_code, prescriber_id, dx_code FROM (
    SELECT *, row_number() OVER (PARTITION BY authorization_no, patient_id, service_code
      ORDER BY printed_at NULLS FIRST, prescriber_id NULLS FIRST, dx_code NULLS FIRST) AS rn
    FROM authorizations WHERE authorization_no IS NOT NULL AND patient_id IS NOT NULL AND service_code IS NOT NULL)
  WHERE rn = 1
),
j AS (
  SELECT l.order_no, l.line_no, l.dx_text, a.authorization_no AS matched, a.dx_code AS adx, a.prescriber_id
  FROM lines l LEFT JOIN a ON a.authorization_no = l.authorization_no AND a.patient_id = l.patient_id AND a.service_code = l.test_code
),
k AS (
  SELECT order_no, line_no,
    CASE WHEN matched IS NOT NULL THEN upper(trim(adx)) ELSE nullif(upper(trim(split_part(dx_text, ' - ', 1))), '') END AS dx_code,
    CASE WHEN matched IS NOT NULL THEN prescriber_id END AS prescriber_id,
    CASE WHEN matched IS NOT NULL THEN 'authorization' ELSE 'line' END AS source
  FROM j
),
icd AS (SELECT code, max(label) AS label FROM codebook WHERE code_system = 'icd10' GROUP BY 1)
SELECT k.order_no, k.line_no, k.dx_code, icd.label AS dx_name, k.prescriber_id, k.source
FROM k LEFT JOIN icd ON icd.code = k.dx_code
