-- Price, cost and section of every distinct billed lab line, with site, age and entry time.
WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY test_code) AS rn FROM lab_lines) WHERE rn = 1),
p AS (
  SELECT json_extract(payload, '$.rows') AS rws FROM sheet_payloads
  WHERE sheet = 'allergens' AND json_valid(payload) AND json_extract(payload, '$.columns') IS NOT NULL
),
r AS (SELECT rws, unnest(range(CAST(json_array_length(rws) AS BIGINT))) AS ri FROM p),
al AS (
  SELECT trim(json_extract_string(rws, '$[' || ri || '][0]')) AS order_no,
    trim(json_extract_string(rws, '$[' || ri || '][1]')) AS test_code,
    regexp_replace(regexp_replace(trim(json_extract_string(rws, '$[' || ri || '][3]')), '\.00?$', ''), '\.', '', 'g') AS t
  FROM r
),
alg AS (
  SELECT order_no, test_code, sum(CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN CAST(t AS DECIMAL(18, 2)) ELSE 0 END) AS amount
  FROM al WHERE order_no IS NOT NULL AND order_no <> '' GROUP BY 1, 2
),
tar AS (SELECT code, max(price) AS price FROM codebook WHERE code_system = 'lab_tariff' GROUP BY 1),
cst AS (
  SELECT code, price AS cost, subcategory AS section FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY price DESC NULLS LAST, subcategory DESC NULLS LAST) AS rn
    FROM codebook WHERE code_system = 'lab_cost') WHERE rn = 1
),
ali AS (SELECT lower(trim(code)) AS k, max(label) AS site_code FROM codebook WHERE code_system = 'site_alias' GROUP BY 1),
x AS (
  SELECT l.*, CAST(coalesce(alg.amount, tar.price, 0) AS DECIMAL(18, 2)) AS price, cst.cost, cst.section, ali.site_code
  FROM lines l
  LEFT JOIN alg ON alg.order_no = l.order_no AND alg.test_code = l.test_code
  LEFT JOIN tar ON tar.code = l.test_code
  LEFT JOIN cst ON cst.code = l.test_code
  LEFT JOIN ali ON ali.k = lower(trim(l.site_text))
)
SELECT order_no, line_no, patient_id, test_code,
  coalesce(try_strptime(trim(entered_text), '%d/%m/%Y %H:%M'), try_strptime(trim(entered_text), '%Y-%m-%d %H:%M:%S')) AS entered_at,
  site_code, TRY_CAST(regexp_extract(age_text, '^\s*([0-9]+)', 1) AS INTEGER) AS age, price,
  CAST(CASE WHEN cost IS NOT NULL THEN cost WHEN test_code IN ('903901', '903902', '903903') THEN price ELSE 0 END
       AS DECIMAL(18, 2)) AS cost,
  CASE WHEN cost IS NOT NULL THEN section WHEN test_code IN ('903901', '903902', '903903') THEN 'REMITIDO' ELSE 'N.A' END AS section
FROM x
