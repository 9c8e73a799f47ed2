-- Reports whose upstream tables all have a non-empty load dated {day}, and the missing ones.
WITH p(report, table_name) AS (VALUES {pairs}),
ok AS (
  SELECT DISTINCT table_name FROM load_ledger
  WHERE loaded_at >= TIMESTAMP '{day}' AND loaded_at < TIMESTAMP '{day_next}' AND row_count > 0
)
SELECT report, count(*) FILTER (WHERE ok.table_name IS NULL) = 0 AS ready,
  list_sort(list_distinct(list(CASE WHEN ok.table_name IS NULL THEN p.table_name END))) AS missing
FROM p LEFT JOIN ok ON ok.table_name = p.table_name GROUP BY report
