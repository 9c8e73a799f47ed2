-- Rows breaking each visit load rule per load day.
WITH e AS (
  SELECT e.*, count(*) OVER (PARTITION BY encounter_id) AS n,
    TRY_CAST(regexp_extract(age_text, '^\s*([0-9]+)', 1) AS INTEGER) AS age, upper(trim(dx_code)) AS dx
  FROM encounters e
),
r AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, list_filter([
    CASE WHEN trim(patient_id) = '999999999' THEN 'placeholder_patient' END,
    CASE WHEN patient_id IS NULL OR trim(patient_id) = '' OR NOT regexp_full_match(trim(patient_id), '[0-9]+') THEN 'bad_patient' END,
    CASE WHEN site_code IS NULL OR site_code NOT IN (SELECT code FROM codebook WHERE code_system = 'site') THEN 'unknown_site' END,
    CASE WHEN service_code IS NULL OR service_code NOT IN (SELECT code FROM codebook WHERE code_system = 'service')
         THEN 'unknown_service' END,
    CASE WHEN dx IS NULL OR NOT regexp_full_match(dx, '[A-Z][0-9]{2}[0-9X]') THEN 'bad_dx' END,
    CASE WHEN age IS NULL OR age > 120 THEN 'bad_age' END,
    CASE WHEN loaded_at < ts THEN 'load_before_visit' END,
    CASE WHEN n > 1 THEN 'repeated_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM e
),
per_day AS (SELECT load_date, count(*) AS n FROM r GROUP BY 1),
b AS (SELECT load_date, unnest(reasons) AS rule FROM r)
SELECT b.load_date, b.rule, count(*) AS failing, max(p.n) AS "rows", count(*) / max(p.n) AS share
FROM b JOIN per_day p ON p.load_date = b.load_date GROUP BY b.load_date, b.rule
