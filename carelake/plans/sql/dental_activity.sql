-- Dental procedures dated in [{m}, {n}) with dentist hours, patient site and age at {period}, and site members.
WITH v AS (SELECT DISTINCT * FROM dental_visits WHERE visit_date >= DATE '{m}' AND visit_date < DATE '{n}'),
v2 AS (
  SELECT * FROM v WHERE NOT (patient_id IS NULL OR trim(patient_id) IN ('', '0', 'SIN DATO')
                             OR NOT regexp_full_match(trim(patient_id), '[0-9]+'))
),
home AS (
  SELECT pid, site_code, age FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY site_code NULLS FIRST, age NULLS FIRST) AS rn FROM (
      SELECT trim(patient_id) AS pid, site_code,
        CASE WHEN birth_date IS NULL THEN NULL
             ELSE year(period) - year(birth_date)
                  - CASE WHEN month(period) < month(birth_date)
                           OR (month(period) = month(birth_date) AND day(period) < day(birth_date)) THEN 1 ELSE 0 END END AS age
      FROM roster WHERE period = DATE '{period}')) WHERE rn = 1
),
hp AS (
  SELECT json_extract(payload, '$.rows') AS rws FROM sheet_payloads
  WHERE sheet = 'dental_hours' AND json_valid(payload) AND json_extract(payload, '$.columns') IS NOT NULL
),
hr AS (SELECT rws, unnest(range(CAST(json_array_length(rws) AS BIGINT))) AS ri FROM hp),
hf AS (
  SELECT trim(json_extract_string(rws, '$[' || ri || '][0]')) AS cid,
    TRY_CAST(trim(json_extract_string(rws, '$[' || ri || '][1]')) AS INTEGER) AS y,
    TRY_CAST(trim(json_extract_string(rws, '$[' || ri || '][2]')) AS INTEGER) AS mo,
    trim(json_extract_string(rws, '$[' || ri || '][3]')) AS h
  FROM hr
),
hrs AS (
  SELECT cid, sum(CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(h AS DOUBLE) END) AS hours
  FROM hf WHERE y = {year} AND mo = {month} GROUP BY cid
),
pop AS (SELECT site_code, count(DISTINCT patient_id) AS n FROM roster WHERE period = DATE '{period}' GROUP BY 1)
SELECT v2.visit_id, v2.patient_id, v2.clinician_id, v2.visit_date, v2.procedure_code,
  coalesce(home.site_code, v2.site_code) AS site_code, home.age, hrs.hours AS clinician_hours,
  CAST(coalesce(pop.n, 0) AS BIGINT) AS site_population
FROM v2
LEFT JOIN home ON home.pid = trim(v2.patient_id)
LEFT JOIN hrs ON hrs.cid = v2.clinician_id
LEFT JOIN pop ON pop.site_code = coalesce(home.site_code, v2.site_code)
