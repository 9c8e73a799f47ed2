-- Specialist referrals and obstetric patients per month, site and specialty, with an ALL row.
WITH svc AS (SELECT code, max(subcategory) AS specialty FROM codebook
             WHERE code_system = 'service' AND category = 'referral' GROUP BY code),
r AS (
  SELECT *, make_date(year(printed_at), month(printed_at), 15) AS period
  FROM authorizations a JOIN svc ON svc.code = a.service_code
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', printed_at), authorization_no, service_code
    ORDER BY printed_at, patient_id NULLS FIRST, site_code NULLS LAST) = 1
),
o AS (
  SELECT *, CAST(specialty IS NOT DISTINCT FROM 'GINECOLOGIA Y OBSTETRICIA' AND row_number() OVER (PARTITION BY period, specialty, patient_id
    ORDER BY printed_at, authorization_no, service_code) = 1 AS INTEGER) AS first_obstetric
  FROM r
)
SELECT period, CASE WHEN grouping(site_code) = 1 THEN 'ALL' ELSE site_code END AS site_code, specialty,
  count(*) AS referrals, CAST(sum(first_obstetric) AS BIGINT) AS obstetric_patients
FROM o GROUP BY GROUPING SETS ((period, site_code, specialty), (period, specialty))
