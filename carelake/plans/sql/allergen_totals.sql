-- Allergen amounts per order and test code entered in [{m}, {n}).
WITH p AS (
  SELECT json_extract(payload, '$.rows') AS rws FROM sheet_payloads
  WHERE sheet = 'allergens' AND json_valid(payload) AND json_extract(payload, '$.columns') IS NOT NULL
),
r AS (SELECT rws, unnest(range(CAST(json_array_length(rws) AS BIGINT))) AS ri FROM p),
f AS (
  SELECT trim(json_extract_string(rws, '$[' || ri || '][0]')) AS order_no,
    trim(json_extract_string(rws, '$[' || ri || '][1]')) AS test_code,
    try_strptime(trim(json_extract_string(rws, '$[' || ri || '][2]')), '%Y-%m-%d %H:%M:%S') AS entered_at,
    regexp_replace(regexp_replace(trim(json_extract_string(rws, '$[' || ri || '][3]')), '\.00?$', ''), '\.', '', 'g') AS t
  FROM r
)
SELECT DATE '{period}' AS period, order_no, test_code,
  CAST(sum(CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN CAST(t AS DECIMAL(18, 2)) ELSE 0 END) AS DECIMAL(18, 2)) AS amount
FROM f WHERE order_no IS NOT NULL AND order_no <> '' AND entered_at >= TIMESTAMP '{m}' AND entered_at < TIMESTAMP '{n}'
GROUP BY order_no, test_code
