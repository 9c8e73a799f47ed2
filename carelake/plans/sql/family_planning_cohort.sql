-- Women 14-49 at {period} who are minors, carry a risk flag or have an epilepsy diagnosis,
-- with their latest nurse visit in [{year_start}, {next_month}).
WITH atp AS (
  SELECT * EXCLUDE (age), trim(patient_id) AS pid,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(period) - year(birth_date)
              - CASE WHEN month(period) < month(birth_date)
                       OR (month(period) = month(birth_date) AND day(period) < day(birth_date))
                     THEN 1 ELSE 0 END END AS age
  FROM roster WHERE period = DATE '{period}'
),
ok AS (SELECT * FROM atp WHERE upper(trim(sex)) = 'F' AND birth_date IS NOT NULL AND age BETWEEN 14 AND 49),
c AS (
  SELECT pid, min(site_code) AS site_code FROM ok GROUP BY pid
),
c2 AS (
  SELECT c.pid, c.site_code, (SELECT min(age) FROM ok WHERE ok.pid = c.pid AND ok.site_code = c.site_code) AS age
  FROM c
),
f AS (
  SELECT DATE '{period}' AS period, c2.pid AS patient_id, c2.site_code, c2.age,
    CASE WHEN c2.age <= 18 THEN 1 ELSE 0 END AS by_age,
    CASE WHEN EXISTS (SELECT 1 FROM atp WHERE atp.pid = c2.pid AND (
      sw_diabetes = 1 OR sw_hypertension = 1 OR sw_chronic = 1 OR sw_renal = 1 OR sw_dyslipidemia = 1
      OR sw_asthma = 1 OR sw_copd = 1 OR sw_hiv = 1 OR sw_cancer_cervix = 1 OR sw_obesity = 1
      OR sw_home_care = 1)) THEN 1 ELSE 0 END AS by_risk,
    CASE WHEN EXISTS (SELECT 1 FROM encounters e WHERE trim(e.patient_id) = c2.pid
      AND upper(trim(e.dx_code)) IN ('G400', 'G401', 'G402', 'G403', 'G404', 'G405', 'G406', 'G409'))
      THEN 1 ELSE 0 END AS by_dx,
    (SELECT max(e.ts) FROM encounters e WHERE trim(e.patient_id) = c2.pid
       AND e.service_code IN (SELECT code FROM codebook WHERE code_system = 'service' AND role = 'nurse')
       AND e.ts >= TIMESTAMP '{year_start}' AND e.ts < TIMESTAMP '{next_month}') AS last_nurse_visit
  FROM c2
)
SELECT * FROM f WHERE by_age = 1 OR by_risk = 1 OR by_dx = 1
