-- Specialist referrals printed in [{m}, {n}) with populations at {period}, obstetric firsts and referrer state.
WITH svc AS (SELECT code, max(subcategory) AS specialty FROM codebook
             WHERE code_system = 'service' AND category = 'referral' GROUP BY code),
a AS (
  SELECT * FROM (
    SELECT a.*, s.specialty,
      row_number() OVER (PARTITION BY a.authorization_no, a.service_code
        ORDER BY a.printed_at, a.prescriber_id NULLS FIRST, a.patient_id NULLS FIRST, a.site_code NULLS FIRST) AS rn
    FROM authorizations a JOIN svc s ON s.code = a.service_code
    WHERE a.printed_at >= TIMESTAMP '{m}' AND a.printed_at < TIMESTAMP '{n}') WHERE rn = 1
),
ob AS (
  SELECT authorization_no, service_code FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY printed_at, authorization_no, service_code) AS rn2
    FROM a WHERE specialty = 'GINECOLOGIA Y OBSTETRICIA') WHERE rn2 = 1
),
pop AS (SELECT site_code, count(DISTINCT patient_id) AS n FROM roster WHERE period = DATE '{period}' GROUP BY 1),
ss AS (
  SELECT trim(clinician_id) AS cid,
    CASE WHEN bool_or(trim(state) = '1') THEN 'active'
         WHEN bool_or(state IS NULL OR trim(state) IN ('2', '3')) THEN 'inactive'
         ELSE 'external' END AS st
  FROM staff GROUP BY 1
)
SELECT a.authorization_no, a.service_code, a.printed_at, a.patient_id, a.site_code, a.specialty,
  CAST(coalesce(pop.n, 0) AS BIGINT) AS site_population,
  CAST((SELECT count(DISTINCT patient_id) FROM roster WHERE period = DATE '{period}') AS BIGINT) AS total_population,
  CAST(CASE WHEN ob.authorization_no IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS obstetric_first,
  a.prescriber_id, coalesce(ss.st, 'external') AS referrer_state
FROM a
LEFT JOIN pop ON pop.site_code = a.site_code
LEFT JOIN ob ON ob.authorization_no = a.authorization_no AND ob.service_code = a.service_code
LEFT JOIN ss ON ss.cid = a.prescriber_id
