-- Enrolment flow per (period, site) against the month before.
WITH x AS (SELECT DISTINCT period, site_code, trim(patient_id) AS pid FROM roster),
y AS (SELECT DISTINCT period, pid FROM x),
periods AS (SELECT DISTINCT period FROM roster),
valid AS (
  SELECT p.period, CAST(p.period - INTERVAL 1 MONTH AS DATE) AS prev
  FROM periods p WHERE CAST(p.period - INTERVAL 1 MONTH AS DATE) IN (SELECT period FROM periods)
),
cells AS (
  SELECT v.period, v.prev, x.site_code FROM valid v JOIN x ON x.period = v.period
  UNION
  SELECT v.period, v.prev, x.site_code FROM valid v JOIN x ON x.period = v.prev
)
SELECT c.period, c.site_code,
  (SELECT count(*) FROM x WHERE x.period = c.period AND x.site_code = c.site_code) AS members,
  (SELECT count(*) FROM x WHERE x.period = c.period AND x.site_code = c.site_code
     AND x.pid NOT IN (SELECT pid FROM y WHERE y.period = c.prev)) AS new_members,
  (SELECT count(*) FROM x WHERE x.period = c.prev AND x.site_code = c.site_code
     AND x.pid NOT IN (SELECT pid FROM y WHERE y.period = c.period)) AS departed,
  (SELECT count(*) FROM x WHERE x.period = c.period AND x.site_code = c.site_code
     AND x.pid NOT IN (SELECT pid FROM x x2 WHERE x2.period = c.prev AND x2.site_code = c.site_code)
     AND x.pid IN (SELECT pid FROM y WHERE y.period = c.prev)) AS moved_in
FROM cells c
