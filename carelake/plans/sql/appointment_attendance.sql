-- Appointments by mark per month, agenda and site, checked against the visits of the day.
WITH a AS (
  SELECT make_date(year(feed_at), month(feed_at), 15) AS period, agenda, site_name, coalesce(upper(trim(attended)), '') AS mark,
    trim(regexp_extract(trim(patient_document), '^\S+\s+(.*)$', 1)) AS patient_id, CAST(feed_at AS DATE) AS day
  FROM feed_rows WHERE feed = 'appointments' QUALIFY row_number() OVER (PARTITION BY row_id, feed_at) = 1
),
v AS (
  SELECT a.*, patient_id NOT IN ('', '999999999') AND EXISTS
    (SELECT 1 FROM encounters e WHERE trim(e.patient_id) = a.patient_id AND CAST(e.ts AS DATE) = a.day) AS seen
  FROM a
)
SELECT period, agenda, CASE WHEN grouping(site_name) = 1 THEN 'ALL' ELSE site_name END AS site_name, count(*) AS appointments,
  count(*) FILTER (mark = 'SI') AS kept, count(*) FILTER (mark = 'NO') AS missed, count(*) FILTER (mark NOT IN ('SI', 'NO')) AS unmarked,
  count(*) FILTER (mark = 'SI' AND seen IS NOT TRUE) AS kept_without_visit, count(*) FILTER (mark = 'NO' AND seen) AS missed_with_visit
FROM v GROUP BY GROUPING SETS ((period, agenda, site_name), (period, agenda))
