-- Roster rows breaking at least one identity, sex, birth, site or repeat rule, with reasons.
WITH e AS (SELECT r.*, count(*) OVER (PARTITION BY period, trim(patient_id)) AS n FROM roster r),
x AS (
  SELECT period, patient_id, site_code, list_sort(list_filter([
    CASE WHEN patient_id IS NULL OR trim(patient_id) = '' OR NOT regexp_full_match(trim(patient_id), '[0-9]+') THEN 'bad_patient' END,
    CASE WHEN sex IS NULL OR upper(trim(sex)) NOT IN ('F', 'M') THEN 'bad_sex' END,
    CASE WHEN birth_date IS NULL OR birth_date < DATE '1900-01-02' OR birth_date > period THEN 'bad_birth' END,
    CASE WHEN site_code IS NULL OR site_code NOT IN (SELECT code FROM codebook WHERE code_system = 'site') THEN 'unknown_site' END,
    CASE WHEN n > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
  FROM e
)
SELECT * FROM x WHERE len(reasons) > 0
