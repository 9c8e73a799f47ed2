-- Loads per listed table in its current day, week or month window at {day}; due when none.
WITH t(table_name, cadence) AS (VALUES {targets}),
w AS (
  SELECT table_name, cadence,
    CASE cadence WHEN 'day' THEN TIMESTAMP '{day}' WHEN 'week' THEN TIMESTAMP '{monday}' ELSE TIMESTAMP '{month}' END AS s,
    CASE cadence WHEN 'day' THEN TIMESTAMP '{day_next}' WHEN 'week' THEN TIMESTAMP '{monday_next}' ELSE TIMESTAMP '{month_next}' END AS e
  FROM t
)
SELECT w.table_name, w.cadence, count(l.load_id) AS loads, count(l.load_id) = 0 AS due
FROM w LEFT JOIN load_ledger l ON l.table_name = w.table_name AND l.loaded_at >= w.s AND l.loaded_at < w.e
GROUP BY w.table_name, w.cadence
