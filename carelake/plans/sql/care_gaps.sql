-- Preventive services that members are due for but haven't had in the past year.
WITH m AS (
  SELECT trim(patient_id) AS patient_id, site_code, sw_diabetes = 1 AS dm, sw_diabetes = 1 OR sw_hypertension = 1 AS chronic,
    sw_prenatal = 1 AS pregnant, upper(trim(sex)) = 'F' AS woman, date_sub('year', birth_date, DATE '{period}') AS age
  FROM roster WHERE period = DATE '{period}'
),
due AS (
  SELECT patient_id, 'hba1c' AS service FROM m WHERE dm
  UNION SELECT patient_id, s FROM m, (VALUES ('creatinine'), ('urinalysis'), ('microalbumin')) v(s) WHERE chronic
  UNION SELECT patient_id, 'prenatal' FROM m WHERE pregnant
  UNION SELECT patient_id, 'cytology' FROM m WHERE woman AND age BETWEEN 25 AND 65
  UNION SELECT patient_id, 'dental' FROM m WHERE age > 2
),
done AS (
  SELECT trim(patient_id) AS patient_id, lower(c.category) AS service FROM lab_results l
    JOIN codebook c ON c.code_system = 'lab_test' AND upper(trim(c.code)) = upper(trim(l.test))
    WHERE validated_at >= DATE '{start}' AND validated_at < DATE '{end}'
  UNION SELECT trim(patient_id), 'prenatal' FROM encounters WHERE ts >= DATE '{start}' AND ts < DATE '{end}' AND service_code IN
    (SELECT code FROM codebook WHERE code_system = 'service' AND subcategory IN ('prenatal_intake', 'prenatal_followup'))
  UNION SELECT trim(patient_id), 'cytology' FROM feed_rows WHERE feed = 'cytologies' AND feed_at >= DATE '{start}' AND feed_at < DATE '{end}'
  UNION SELECT trim(patient_id), 'dental' FROM dental_visits WHERE visit_date >= DATE '{start}' AND visit_date < DATE '{end}'
)
SELECT patient_id, service, (SELECT min(site_code) FROM m WHERE m.patient_id = due.patient_id) AS site_code
FROM due ANTI JOIN done USING (patient_id, service)
