-- Loads, rows, empty loads and last load time per table and day.
SELECT table_name, CAST(loaded_at AS DATE) AS load_date, count(*) AS loads,
  CAST(coalesce(sum(coalesce(row_count, 0)), 0) AS BIGINT) AS rows_loaded,
  count(*) FILTER (WHERE row_count IS NULL OR row_count = 0) AS empty_loads, max(loaded_at) AS last_loaded_at
FROM load_ledger GROUP BY 1, 2
