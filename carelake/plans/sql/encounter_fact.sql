-- Visits loaded on {run} for the month [{m}, {n}), enriched with site, type, populations and clinician.
WITH b AS (
  SELECT *, CAST(ts AS DATE) AS visit_date,
    row_number() OVER (PARTITION BY CAST(ts AS DATE), order_no, service_code ORDER BY loaded_at DESC, encounter_id DESC) AS rn
  FROM encounters
  WHERE loaded_at >= TIMESTAMP '{run}' AND loaded_at < TIMESTAMP '{run_next}'
    AND ts >= TIMESTAMP '{m}' AND ts < TIMESTAMP '{n}'
),
svc AS (SELECT code, max(category) AS category FROM codebook WHERE code_system = 'service' GROUP BY code),
sites AS (SELECT code, max(label) AS label FROM codebook WHERE code_system = 'site' GROUP BY code),
pop AS (SELECT site_code, count(DISTINCT patient_id) AS n FROM roster WHERE period = DATE '{period}' GROUP BY 1),
st AS (
  SELECT cid, site_code, job FROM (
    SELECT trim(clinician_id) AS cid, site_code, job,
      row_number() OVER (PARTITION BY trim(clinician_id) ORDER BY updated_at DESC, site_code DESC NULLS LAST, job DESC NULLS LAST) AS rn
    FROM staff) WHERE rn = 1
)
SELECT b.encounter_id, b.visit_date, b.ts, b.order_no, DATE '{period}' AS period, b.site_code, sites.label AS site_name,
  b.patient_id, b.clinician_id, b.service_code, b.dx_code, coalesce(svc.category, 'other') AS visit_type,
  CAST(coalesce(pop.n, 0) AS BIGINT) AS site_population,
  CAST(coalesce((SELECT sum(n) FROM pop), 0) AS BIGINT) AS total_population,
  st.site_code AS clinician_site, coalesce(st.job, 'EXTERNAL') AS clinician_job
FROM b
LEFT JOIN svc ON svc.code = b.service_code
LEFT JOIN sites ON sites.code = b.site_code
LEFT JOIN pop ON pop.site_code = b.site_code
LEFT JOIN st ON st.cid = b.clinician_id
WHERE b.rn = 1
