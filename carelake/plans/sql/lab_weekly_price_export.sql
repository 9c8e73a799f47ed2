-- Priced lab lines entered in the week from {sunday}, in order of entry.
SELECT order_no, line_no, patient_id, test_code, entered_at, site_code, price, cost, section
FROM ({priced}) WHERE entered_at >= TIMESTAMP '{sunday}' AND entered_at < TIMESTAMP '{sunday_next}'
ORDER BY entered_at, order_no, line_no
