-- Active staff: each clinician's latest row when its state is 1, unless staff_active loaded in the week of {monday}.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY clinician_id
    ORDER BY updated_at DESC, state DESC NULLS LAST, job DESC NULLS LAST, name DESC NULLS LAST,
             site_code DESC NULLS LAST, hired DESC NULLS LAST) AS rn
  FROM staff
)
SELECT clinician_id, name, site_code, upper(trim(job)) AS job, hired, updated_at FROM l
WHERE rn = 1 AND trim(state) = '1'
  AND NOT EXISTS (SELECT 1 FROM load_ledger WHERE table_name = 'staff_active'
                  AND loaded_at >= TIMESTAMP '{monday}' AND loaded_at < TIMESTAMP '{monday_next}')
