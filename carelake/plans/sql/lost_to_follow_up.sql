-- Tested diabetics over 70 at {period} without remote contact since {m152} or in-person contact since {m365}.
WITH ctl AS ({control}),
svc AS (SELECT DISTINCT code, subcategory, remote FROM codebook WHERE code_system = 'service'),
cv AS (
  SELECT * FROM (
    SELECT e.encounter_id, trim(e.patient_id) AS patient_id, e.ts, s.remote,
      row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.loaded_at DESC, e.dx_code DESC NULLS LAST, e.site_code DESC NULLS LAST,
                                                        e.clinician_id DESC NULLS LAST, e.patient_id DESC NULLS LAST, e.ts DESC NULLS LAST) AS rn
    FROM encounters e JOIN svc s ON s.code = e.service_code AND s.subcategory = 'chronic'
    WHERE e.ts < TIMESTAMP '{n}') WHERE rn = 1
)
SELECT c.patient_id, c.site_code, c.age, c.last_value, c.control,
  (SELECT max(ts) FROM cv WHERE cv.patient_id = c.patient_id AND cv.ts < TIMESTAMP '{n}') AS last_visit
FROM ctl c
WHERE c.age > 70
  AND NOT EXISTS (SELECT 1 FROM cv WHERE cv.patient_id = c.patient_id AND cv.remote = 1
                  AND cv.ts >= TIMESTAMP '{m152}' AND cv.ts < TIMESTAMP '{n}')
  AND NOT EXISTS (SELECT 1 FROM cv WHERE cv.patient_id = c.patient_id AND cv.remote = 0
                  AND cv.ts >= TIMESTAMP '{m365}' AND cv.ts < TIMESTAMP '{n}')
