-- Latest visit and load time per site and over all rows.
SELECT site_code, max(ts) AS last_ts, max(loaded_at) AS last_loaded_at, count(*) AS "rows" FROM encounters GROUP BY site_code
UNION ALL
SELECT 'ALL', max(ts), max(loaded_at), count(*) FROM encounters
