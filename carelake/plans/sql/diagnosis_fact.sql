-- General and unscheduled visits in [{m}, {n}) with staff state and ICD-10 attributes.
WITH svc AS (SELECT code, max(category) AS category FROM codebook WHERE code_system = 'service' GROUP BY code),
e AS (
  SELECT e.*, coalesce(svc.category, 'other') AS visit_type
  FROM encounters e LEFT JOIN svc ON svc.code = e.service_code
  WHERE e.ts >= TIMESTAMP '{m}' AND e.ts < TIMESTAMP '{n}'
),
v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC, dx_code DESC NULLS LAST, site_code DESC NULLS LAST,
                                                        clinician_id DESC NULLS LAST, patient_id DESC NULLS LAST, ts DESC NULLS LAST) AS rn
                 FROM e WHERE visit_type IN ('general', 'unscheduled')) WHERE rn = 1
),
icd AS (SELECT code, max(label) AS label, max(category) AS category FROM codebook WHERE code_system = 'icd10' GROUP BY code),
ss AS (
  SELECT trim(clinician_id) AS cid,
    CASE WHEN bool_or(trim(state) = '1') THEN 'active'
         WHEN bool_or(state IS NULL OR trim(state) IN ('2', '3')) THEN 'inactive'
         ELSE 'external' END AS st
  FROM staff GROUP BY 1
)
SELECT v.encounter_id, v.ts, v.site_code, v.patient_id, v.clinician_id, v.visit_type,
  nullif(upper(trim(v.dx_code)), '') AS dx_code, icd.label AS dx_name, icd.category AS condition_group,
  coalesce(ss.st, 'external') AS staff_state
FROM v LEFT JOIN icd ON icd.code = nullif(upper(trim(v.dx_code)), '') LEFT JOIN ss ON ss.cid = v.clinician_id
