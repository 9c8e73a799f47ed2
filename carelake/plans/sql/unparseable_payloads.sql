-- Payloads that are not valid JSON with a list of column names.
SELECT payload_id, sheet, tab FROM sheet_payloads
WHERE NOT json_valid(payload) OR json_type(json_extract(payload, '$.columns')) IS DISTINCT FROM 'ARRAY'
