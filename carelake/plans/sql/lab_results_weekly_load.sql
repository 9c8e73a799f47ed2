-- Lab results validated from Sunday {sunday} to the next Saturday, unless lab_results loaded in the week of {monday}.
SELECT order_no, patient_id, kind, test, result, validated_at, abnormal FROM lab_results
WHERE validated_at >= TIMESTAMP '{sunday}' AND validated_at < TIMESTAMP '{sunday_next}'
  AND NOT EXISTS (SELECT 1 FROM load_ledger WHERE table_name = 'lab_results'
                  AND loaded_at >= TIMESTAMP '{monday}' AND loaded_at < TIMESTAMP '{monday_next}')
