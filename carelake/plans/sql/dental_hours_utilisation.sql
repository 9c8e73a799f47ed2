-- Dental procedures, clinic hours and procedures per hour of every dentist and month.
WITH v AS (
  SELECT make_date(year(visit_date), month(visit_date), 15) AS period, trim(clinician_id) AS clinician_id, count(*) AS procedures
  FROM (SELECT DISTINCT * FROM dental_visits WHERE regexp_full_match(trim(patient_id), '[0-9]+') AND trim(patient_id) <> '0')
  GROUP BY 1, 2
),
p AS (SELECT json_extract(payload, '$.rows') AS rws FROM sheet_payloads WHERE sheet = 'dental_hours' AND json_valid(payload)),
r AS (SELECT unnest(CAST(rws AS JSON[])) AS r FROM p),
h AS (
  SELECT make_date(TRY_CAST(trim(r ->> '$[1]') AS INTEGER), TRY_CAST(trim(r ->> '$[2]') AS INTEGER), 15) AS period,
    trim(r ->> '$[0]') AS clinician_id, sum(TRY_CAST(trim(r ->> '$[3]') AS DOUBLE)) AS hours
  FROM r WHERE trim(r ->> '$[0]') <> '' AND TRY_CAST(trim(r ->> '$[1]') AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(r ->> '$[2]') AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(trim(r ->> '$[3]') AS DOUBLE) IS NOT NULL
  GROUP BY 1, 2
)
SELECT period, clinician_id, coalesce(procedures, 0) AS procedures, hours, coalesce(procedures, 0) / nullif(hours, 0) AS per_hour
FROM v FULL JOIN h USING (period, clinician_id)
