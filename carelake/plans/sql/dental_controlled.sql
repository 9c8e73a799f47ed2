-- Patients with a controlled-plaque visit in [{m}, {n}) and their distinct visit days since {start}.
WITH v AS (
  SELECT trim(patient_id) AS pid, visit_date, trim(clinician_id) AS cid, upper(trim(controlled)) = 'SI' AS ok
  FROM dental_visits
  WHERE visit_date >= DATE '{start}' AND visit_date < DATE '{n}'
    AND NOT (patient_id IS NULL OR trim(patient_id) IN ('', '0', 'SIN DATO') OR NOT regexp_full_match(trim(patient_id), '[0-9]+'))
),
last AS (
  SELECT pid, cid FROM (
    SELECT pid, cid, row_number() OVER (PARTITION BY pid ORDER BY visit_date DESC, cid ASC NULLS FIRST) AS rn
    FROM v WHERE ok AND visit_date >= DATE '{m}') WHERE rn = 1
),
days AS (SELECT pid, count(DISTINCT visit_date) AS d FROM v GROUP BY pid),
st AS (
  SELECT cid, job FROM (
    SELECT trim(clinician_id) AS cid, job,
      row_number() OVER (PARTITION BY trim(clinician_id) ORDER BY updated_at DESC, job DESC NULLS LAST) AS rn
    FROM staff) WHERE rn = 1
)
SELECT last.pid AS patient_id, CAST(days.d AS BIGINT) AS visit_days, last.cid AS clinician_id,
  coalesce(upper(trim(st.job)), 'EXTERNAL') AS clinician_job
FROM last JOIN days ON days.pid = last.pid LEFT JOIN st ON st.cid = last.cid
