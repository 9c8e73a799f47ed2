-- Interpretable results validated on {day} for in-house orders, released when lab_results loaded on {run}.
WITH res AS (SELECT DISTINCT * FROM lab_results WHERE validated_at >= TIMESTAMP '{day}' AND validated_at < TIMESTAMP '{run}'),
ok AS (
  SELECT *, CASE WHEN upper(trim(abnormal)) IN ('SI', 'S') THEN 'abnormal' WHEN upper(trim(abnormal)) IN ('NO', 'N') THEN 'normal' END AS status
  FROM res
  WHERE result IS NOT NULL AND upper(trim(result)) NOT IN ('MEMO', '') AND ref_min IS NOT NULL AND ref_max IS NOT NULL
    AND trim(ref_min) NOT IN ('', 'N.A') AND trim(ref_max) NOT IN ('', 'N.A')
),
c AS (
  SELECT pid, phone, email FROM (
    SELECT trim(patient_id) AS pid, phone, email,
      row_number() OVER (PARTITION BY trim(patient_id) ORDER BY period DESC, site_code NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS rn
    FROM roster) WHERE rn = 1
)
SELECT o.order_no, o.patient_id, o.test, o.result, o.ref_min, o.ref_max, o.validated_at, o.status, c.phone, c.email
FROM ok o LEFT JOIN c ON c.pid = trim(o.patient_id)
WHERE o.status IS NOT NULL AND o.order_no IN (SELECT order_no FROM lab_lines)
  AND EXISTS (SELECT 1 FROM load_ledger WHERE table_name = 'lab_results'
              AND loaded_at >= TIMESTAMP '{run}' AND loaded_at < TIMESTAMP '{run_next}')
