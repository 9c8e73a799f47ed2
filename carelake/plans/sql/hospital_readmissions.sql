-- Discharges followed by another hospital or emergency event within thirty days, per month and site.
WITH e AS (
  SELECT *, trim(patient_id) AS patient FROM admissions
  QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY loaded_at DESC) = 1
),
k AS (SELECT * FROM e WHERE patient <> '999999999'),
d AS (
  SELECT make_date(year(discharged_at), month(discharged_at), 15) AS period, site_code,
    EXISTS (SELECT 1 FROM k o WHERE o.kind = 'hospital' AND o.patient = k.patient AND o.event_no <> k.event_no
      AND o.admitted_at >= k.discharged_at AND o.admitted_at < k.discharged_at + INTERVAL 720 HOUR) AS h,
    EXISTS (SELECT 1 FROM k o WHERE o.kind = 'emergency' AND o.patient = k.patient AND o.event_no <> k.event_no
      AND o.admitted_at >= k.discharged_at AND o.admitted_at < k.discharged_at + INTERVAL 720 HOUR) AS u
  FROM k WHERE kind = 'hospital' AND discharged_at + INTERVAL 720 HOUR <= (SELECT max(admitted_at) FROM k)
)
SELECT period, CASE WHEN grouping(site_code) = 1 THEN 'ALL' ELSE site_code END AS site_code, count(*) AS discharges,
  count(*) FILTER (h) AS readmitted, count(*) FILTER (u) AS emergency, count(*) FILTER (h) / count(*) AS rate
FROM d GROUP BY GROUPING SETS ((period, site_code), (period))
