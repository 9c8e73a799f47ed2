-- Visit-id parts, clock times and junk-patient marks of every dental visit row.
WITH p AS (
  SELECT *, string_split(visit_id, '-') AS parts,
    '^\s*([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\s*$' AS pat
  FROM dental_visits
),
c AS (
  SELECT *,
    TRY_CAST(regexp_extract(start_text, pat, 1) AS INTEGER) AS sh, TRY_CAST(regexp_extract(start_text, pat, 2) AS INTEGER) AS sm,
    TRY_CAST(coalesce(nullif(regexp_extract(start_text, pat, 3), ''), '0') AS INTEGER) AS ss,
    TRY_CAST(regexp_extract(end_text, pat, 1) AS INTEGER) AS eh, TRY_CAST(regexp_extract(end_text, pat, 2) AS INTEGER) AS em,
    TRY_CAST(coalesce(nullif(regexp_extract(end_text, pat, 3), ''), '0') AS INTEGER) AS es
  FROM p
),
t AS (
  SELECT *,
    CASE WHEN sh IS NOT NULL AND sh < 24 AND sm < 60 AND ss < 60 THEN printf('%02d:%02d:%02d', sh, sm, ss) END AS start_time,
    CASE WHEN eh IS NOT NULL AND eh < 24 AND em < 60 AND es < 60 THEN printf('%02d:%02d:%02d', eh, em, es) END AS end_time
  FROM c
)
SELECT visit_id, parts[1] AS id_clinician, coalesce(parts[3], '') AS id_patient,
  CASE WHEN len(parts) >= 6 THEN CAST(try_strptime(parts[4] || '-' || parts[5] || '-' || parts[6], '%Y-%m-%d') AS DATE) END AS id_date,
  start_time, end_time,
  CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
       THEN CAST(floor(((eh * 3600 + em * 60 + es) - (sh * 3600 + sm * 60 + ss)) / 60) AS INTEGER) END AS minutes,
  (patient_id IS NULL OR trim(patient_id) IN ('', '0', 'SIN DATO') OR NOT regexp_full_match(trim(patient_id), '[0-9]+')) AS junk
FROM t
