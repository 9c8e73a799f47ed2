-- Each co-payment with the number and sum of its invoice items that were not credited.
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY paid_at DESC) = 1),
i AS (SELECT * FROM invoice_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY invoiced_at) = 1),
s AS (
  SELECT payment_id, count(*) FILTER (WHERE credited_at IS NULL) AS items,
    coalesce(sum(coalesce(CASE WHEN regexp_full_match(trim(total_text), '[+-]?[0-9]+(\.0)?')
      THEN CAST(trim(total_text) AS DECIMAL(18, 2)) END, 0)) FILTER (WHERE credited_at IS NULL), 0) AS invoiced
  FROM i GROUP BY payment_id
)
SELECT coalesce(p.payment_id, s.payment_id) AS payment_id, p.authorization_no, p.amount AS paid, coalesce(items, 0) AS items,
  CAST(coalesce(invoiced, 0) AS DECIMAL(18, 2)) AS invoiced,
  CASE WHEN p.payment_id IS NULL THEN 'no_payment' WHEN coalesce(items, 0) = 0 THEN 'not_invoiced'
       WHEN p.amount = invoiced THEN 'matched' ELSE 'different' END AS status
FROM p FULL JOIN s ON s.payment_id = p.payment_id
