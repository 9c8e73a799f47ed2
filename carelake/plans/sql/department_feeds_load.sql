-- Every record of the departments' feeds once: rows whose key is in no earlier load of their target.
WITH rows_ AS (
  SELECT 'queue_tickets' AS target, issued_at AS event_at, CAST(ticket_id AS VARCHAR) AS record_id, NULL AS amount_text,
    CAST(NULL AS DECIMAL(18, 2)) AS amount, CAST(ticket_id AS VARCHAR) AS key, CAST(issued_at AS DATE) AS load_day FROM queue_tickets
  UNION ALL
  SELECT 'payments', paid_at, CAST(payment_id AS VARCHAR), NULL, amount, authorization_no, CAST(paid_at AS DATE) FROM payments
  UNION ALL
  SELECT 'invoice_items', invoiced_at, item_id, coalesce(total_text, ''), NULL, NULL, CAST(invoiced_at AS DATE) FROM invoice_items
  UNION ALL
  SELECT feed, feed_at, CAST(row_id AS VARCHAR), CASE WHEN feed = 'sick_leaves' THEN coalesce(cost_text, '') END,
    CASE WHEN feed = 'imaging_invoices' THEN amount END, CASE WHEN feed <> 'appointments' THEN CAST(row_id AS VARCHAR) END,
    CAST(date_trunc(CASE WHEN feed = 'sick_leaves' THEN 'month' ELSE 'day' END, feed_at) AS DATE) FROM feed_rows
)
SELECT target, event_at, record_id, CASE WHEN amount_text IS NULL THEN amount
  ELSE coalesce(TRY_CAST(regexp_extract(trim(amount_text), '^([+-]?[0-9]+)(\.00?)?$', 1) AS DECIMAL(18, 2)), 0) END AS amount
FROM rows_ r
WHERE key IS NULL OR load_day = (SELECT min(load_day) FROM rows_ e WHERE e.target = r.target AND e.key = r.key)
