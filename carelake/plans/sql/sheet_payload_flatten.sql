-- Every cell of every parseable payload, named by its column header.
WITH p AS (
  SELECT payload_id, sheet, tab, json_transform(json_extract(payload, '$.columns'), '["VARCHAR"]') AS cols,
         json_extract(payload, '$.rows') AS rws
  FROM sheet_payloads WHERE json_valid(payload)
),
r AS (SELECT payload_id, sheet, tab, cols, rws, unnest(range(CAST(json_array_length(rws) AS BIGINT))) AS ri FROM p
      WHERE cols IS NOT NULL),
c AS (SELECT payload_id, sheet, tab, ri, cols, rws, unnest(range(len(cols))) AS ci FROM r)
SELECT payload_id, sheet, tab, CAST(ri + 1 AS INTEGER) AS row_no, CAST(ci + 1 AS INTEGER) AS col_no,
  cols[ci + 1] AS column_name, json_extract_string(rws, '$[' || ri || '][' || ci || ']') AS value
FROM c
