-- Leaves, days and cost per payroll month and job, with an ALL row.
WITH l AS (SELECT * FROM feed_rows WHERE feed = 'sick_leaves' QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY feed_at) = 1),
s AS (SELECT trim(clinician_id) AS clinician_id, upper(trim(job)) AS job FROM staff
      QUALIFY row_number() OVER (PARTITION BY trim(clinician_id) ORDER BY updated_at DESC, job DESC) = 1),
x AS (
  SELECT make_date(year(feed_at), month(feed_at), 15) AS period, coalesce(s.job, 'EXTERNAL') AS job, coalesce(days, 0) AS days,
    CASE WHEN regexp_full_match(trim(cost_text), '[+-]?[0-9]+(\.00)?') THEN CAST(CAST(trim(cost_text) AS DOUBLE) AS BIGINT)
         ELSE 0 END AS cost
  FROM l LEFT JOIN s ON s.clinician_id = trim(l.clinician_id)
)
SELECT period, CASE WHEN grouping(job) = 1 THEN 'ALL' ELSE job END AS job, count(*) AS leaves,
  CAST(sum(days) AS BIGINT) AS days, CAST(sum(cost) AS BIGINT) AS cost
FROM x GROUP BY GROUPING SETS ((period, job), (period))
