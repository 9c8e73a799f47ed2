-- Billed lines with their price and cost per month and site, with an ALL row per month.
WITH l AS (SELECT *, make_date(year(entered_at), month(entered_at), 15) AS period FROM ({priced}))
SELECT period, CASE WHEN grouping(site_code) = 1 THEN 'ALL' ELSE site_code END AS site_code, count(*) AS lines,
  CAST(sum(price) AS DECIMAL(18, 2)) AS turnover, CAST(sum(cost) AS DECIMAL(18, 2)) AS cost
FROM l GROUP BY GROUPING SETS ((period, site_code), (period))
