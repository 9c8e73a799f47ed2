-- Tickets, calls and exact wait percentiles per month, site and queue, with an ALL row.
WITH t AS (
  SELECT make_date(year(issued_at), month(issued_at), 15) AS period, site_code, queue,
    regexp_extract(trim(wait_text), '^(?:([0-9]+) days? )?([0-9][0-9]):([0-5][0-9]):([0-5][0-9])$', ['d', 'h', 'm', 's']) AS w
  FROM queue_tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY issued_at DESC) = 1
),
x AS (SELECT *, coalesce(TRY_CAST(w.d AS BIGINT), 0) * 86400 + TRY_CAST(w.h AS BIGINT) * 3600 + TRY_CAST(w.m AS BIGINT) * 60
        + TRY_CAST(w.s AS BIGINT) AS wait FROM t)
SELECT period, CASE WHEN grouping(site_code) = 1 THEN 'ALL' ELSE site_code END AS site_code, queue, count(*) AS tickets,
  count(wait) AS called, list_sort(list(wait) FILTER (WHERE wait IS NOT NULL))[(count(wait) + 1) // 2] AS median_seconds,
  list_sort(list(wait) FILTER (WHERE wait IS NOT NULL))[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM x GROUP BY GROUPING SETS ((period, site_code, queue), (period, queue))
