-- The roster delivered for {period}, typed and stamped with load date {as_of}, unless roster loaded in that month.
WITH r AS (SELECT DISTINCT * FROM roster WHERE period = DATE '{period}')
SELECT period, nullif(trim(patient_id), '') AS patient_id,
  nullif(upper(trim(regexp_replace(first_name, '\s+', ' ', 'g'))), '') AS first_name,
  nullif(upper(trim(regexp_replace(second_name, '\s+', ' ', 'g'))), '') AS second_name,
  nullif(upper(trim(regexp_replace(last_name, '\s+', ' ', 'g'))), '') AS last_name,
  nullif(upper(trim(regexp_replace(second_last_name, '\s+', ' ', 'g'))), '') AS second_last_name,
  CASE WHEN upper(trim(sex)) IN ('F', 'M') THEN upper(trim(sex)) END AS sex, birth_date, site_code,
  sw_diabetes, sw_hypertension, sw_insulin AS insulin, DATE '{as_of}' AS load_date
FROM r
WHERE NOT EXISTS (SELECT 1 FROM load_ledger WHERE table_name = 'roster'
                  AND loaded_at >= TIMESTAMP '{month}' AND loaded_at < TIMESTAMP '{month_next}')
