-- Orders billed without a result, and orders with results that were never billed.
SELECT order_no, 'no_result' AS gap, min(trim(patient_id)) AS patient_id, count(DISTINCT test_code) AS tests,
  CAST(sum(price) AS DECIMAL(18, 2)) AS amount
FROM ({priced}) WHERE order_no NOT IN (SELECT order_no FROM lab_results) GROUP BY order_no
UNION ALL
SELECT order_no, 'not_billed', min(trim(patient_id)), count(DISTINCT lower(trim(test))), NULL
FROM lab_results WHERE order_no NOT IN (SELECT order_no FROM lab_lines) GROUP BY order_no
