-- Every lab result typed as a number with censoring and kind.
WITH r AS (
  SELECT *, CASE WHEN left(trim(result), 1) IN ('<', '>') THEN trim(substr(trim(result), 2)) ELSE trim(result) END AS v
  FROM lab_results
),
t AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v AS DECIMAL(12, 4)) END AS value
  FROM r
)
SELECT order_no, patient_id, test, validated_at, trim(result) AS result,
  CASE WHEN left(trim(result), 1) IN ('<', '>') THEN left(trim(result), 1) END AS censor, value,
  CASE WHEN upper(trim(result)) = 'MEMO' THEN 'memo' WHEN result IS NULL OR trim(result) = '' THEN 'empty'
       WHEN value IS NOT NULL THEN 'numeric' ELSE 'text' END AS kind
FROM t
