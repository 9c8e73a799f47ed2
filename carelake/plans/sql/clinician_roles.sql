-- Last listed role row per clinician over the role tabs, by tab name then position.
WITH p AS (
  SELECT tab, json_extract(payload, '$.rows') AS rws FROM sheet_payloads
  WHERE sheet = 'roles' AND json_valid(payload) AND json_extract(payload, '$.columns') IS NOT NULL
),
r AS (SELECT tab, rws, unnest(range(CAST(json_array_length(rws) AS BIGINT))) AS ri FROM p),
f AS (
  SELECT tab, ri, trim(json_extract_string(rws, '$[' || ri || '][0]')) AS cid,
    upper(nullif(trim(json_extract_string(rws, '$[' || ri || '][1]')), '')) AS role,
    upper(nullif(trim(json_extract_string(rws, '$[' || ri || '][2]')), '')) AS role_2
  FROM r
),
g AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY tab DESC, ri DESC) AS rn FROM f WHERE cid IS NOT NULL AND cid <> '')
SELECT cid AS clinician_id, role, role_2, tab FROM g WHERE rn = 1
