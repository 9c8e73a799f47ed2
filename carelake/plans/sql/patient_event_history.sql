-- Events of every identified patient from six feeds; rows equal in all columns are one event.
WITH e AS (
  SELECT patient_id, ts AS event_at, 'encounters' AS origin, CAST(encounter_id AS VARCHAR) AS event_no, site_code,
    service_code AS code, clinician_id, NULL AS result, NULL AS stay_days FROM encounters
  UNION ALL SELECT patient_id, validated_at, 'lab_results', order_no, site_code, test, clinician_id, result, NULL FROM lab_results
  UNION ALL SELECT patient_id, printed_at, 'authorizations', authorization_no, site_code, service_code, prescriber_id, NULL, NULL
    FROM authorizations
  UNION ALL SELECT patient_id, admitted_at, 'admissions', event_no, site_code, dx_code, NULL, NULL, stay_days FROM admissions
  UNION ALL SELECT patient_id, CAST(visit_date AS TIMESTAMP), 'dental_visits', visit_id, site_code, procedure_code, clinician_id,
    NULL, NULL FROM dental_visits
  UNION ALL SELECT patient_id, feed_at, 'cytologies', CAST(row_id AS VARCHAR), site_code, NULL, clinician_id, result, NULL
    FROM feed_rows WHERE feed = 'cytologies'
)
SELECT DISTINCT trim(patient_id) AS patient_id, event_at, origin, event_no, site_code, code, clinician_id, result,
  CAST(stay_days AS INTEGER) AS stay_days
FROM e WHERE regexp_full_match(trim(patient_id), '[0-9]+') AND trim(patient_id) <> '999999999'
