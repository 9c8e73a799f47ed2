-- Status, job, site and tenure at {as_of} of every clinician seen in visits, lab lines or authorisations.
WITH ids AS (
  SELECT DISTINCT id FROM (
    SELECT trim(clinician_id) AS id FROM encounters UNION ALL SELECT trim(clinician_id) FROM lab_lines
    UNION ALL SELECT trim(prescriber_id) FROM authorizations) WHERE id IS NOT NULL
),
ss AS (
  SELECT trim(clinician_id) AS cid,
    CASE WHEN bool_or(trim(state) = '1') THEN 'active'
         WHEN bool_or(state IS NULL OR trim(state) IN ('2', '3')) THEN 'inactive'
         ELSE 'external' END AS st
  FROM staff GROUP BY 1
),
st AS (
  SELECT cid, job, site_code, hired FROM (
    SELECT trim(clinician_id) AS cid, job, site_code, hired,
      row_number() OVER (PARTITION BY trim(clinician_id)
        ORDER BY updated_at DESC, job DESC NULLS LAST, site_code DESC NULLS LAST, hired DESC NULLS LAST) AS rn
    FROM staff) WHERE rn = 1
),
t AS (
  SELECT ids.id, coalesce(ss.st, 'external') AS state, upper(trim(st.job)) AS job, st.site_code,
    CASE WHEN st.hired IS NULL THEN 0
         ELSE (year(DATE '{as_of}') - year(st.hired)) * 12 + month(DATE '{as_of}') - month(st.hired)
              - CASE WHEN day(DATE '{as_of}') < day(st.hired) THEN 1 ELSE 0 END END AS tenure
  FROM ids LEFT JOIN ss ON ss.cid = ids.id LEFT JOIN st ON st.cid = ids.id
)
SELECT id AS clinician_id, state, job, site_code, CAST(tenure AS INTEGER) AS tenure_months,
  CAST(CASE WHEN tenure <= 4 THEN 1 ELSE 2 END AS INTEGER) AS tenure_flag
FROM t
