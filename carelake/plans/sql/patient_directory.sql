-- One contact row per patient from the latest roster listing.
WITH r AS (
  SELECT *, trim(patient_id) AS pid, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
    row_number() OVER (PARTITION BY trim(patient_id)
                       ORDER BY period DESC, site_code ASC NULLS LAST, loaded_at DESC) AS rn
  FROM roster
)
SELECT pid AS patient_id,
  nullif(trim(regexp_replace(translate(upper(concat_ws(' ', nullif(trim(first_name), ''), nullif(trim(second_name), ''),
         nullif(trim(last_name), ''), nullif(trim(second_last_name), ''))), 'ÁÉÍÓÚÜÀÈÌÒÙ', 'AEIOUUAEIOU'),
         '\s+', ' ', 'g')), '') AS full_name,
  CASE WHEN length(digits) = 10 AND starts_with(digits, '3') THEN digits END AS phone,
  CASE WHEN contains(lower(trim(email)), '@') THEN lower(trim(email)) END AS email,
  site_code, period AS last_period
FROM r WHERE rn = 1
