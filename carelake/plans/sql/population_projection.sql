-- Next month's projected members per site: floor(latest count on or before {period} * 1.05).
WITH c AS (
  SELECT site_code, period, count(DISTINCT trim(patient_id)) AS n
  FROM roster WHERE period <= DATE '{period}' GROUP BY 1, 2
),
l AS (SELECT site_code, max(period) AS base_period FROM c GROUP BY 1)
SELECT l.site_code, l.base_period, CAST(c.n AS BIGINT) AS base_members,
       CAST(l.base_period + INTERVAL 1 MONTH AS DATE) AS period,
       CAST(floor(c.n * 1.05) AS BIGINT) AS projected
FROM l JOIN c ON c.site_code = l.site_code AND c.period = l.base_period
