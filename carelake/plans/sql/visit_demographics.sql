-- Visits in [{m}, {n}) by type, site, sex and age band with band denominators at {period}.
WITH svc AS (SELECT code, max(category) AS category FROM codebook WHERE code_system = 'service' GROUP BY code),
e AS (
  SELECT encounter_id, site_code, coalesce(svc.category, 'other') AS visit_type, upper(trim(sex)) AS sex,
    TRY_CAST(regexp_extract(age_text, '^\s*([0-9]+)', 1) AS INTEGER) AS age
  FROM encounters LEFT JOIN svc ON svc.code = encounters.service_code
  WHERE ts >= TIMESTAMP '{m}' AND ts < TIMESTAMP '{n}' AND site_code IS NOT NULL AND site_code NOT IN ('410106', '410107')
),
e2 AS (
  SELECT *, CASE WHEN age BETWEEN 0 AND 5 THEN '0-5' WHEN age BETWEEN 6 AND 14 THEN '6-14'
                 WHEN age BETWEEN 15 AND 44 THEN '15-44' WHEN age BETWEEN 45 AND 59 THEN '45-59'
                 WHEN age >= 60 THEN '60+' END AS age_band
  FROM e WHERE sex IN ('F', 'M')
),
vis AS (
  SELECT site_code, visit_type, sex, age_band, count(DISTINCT encounter_id) AS visits
  FROM e2 WHERE age_band IS NOT NULL GROUP BY 1, 2, 3, 4
),
mem AS (
  SELECT site_code, patient_id, upper(trim(sex)) AS sex,
    year(period) - year(birth_date)
      - CASE WHEN month(period) < month(birth_date)
               OR (month(period) = month(birth_date) AND day(period) < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM roster WHERE period = DATE '{period}' AND birth_date IS NOT NULL
),
bands(age_band, lo, hi) AS (VALUES ('0-5', 0, 4), ('6-14', 6, 14), ('15-44', 15, 44), ('45-59', 45, 59), ('60+', 60, 100000))
SELECT DATE '{period}' AS period, v.site_code, v.visit_type, v.sex, v.age_band, CAST(v.visits AS BIGINT) AS visits,
  CAST((SELECT count(DISTINCT m.patient_id) FROM mem m
        WHERE m.site_code = v.site_code AND m.sex = v.sex AND m.age BETWEEN b.lo AND b.hi) AS BIGINT) AS band_sex_population,
  CAST((SELECT count(DISTINCT m.patient_id) FROM mem m
        WHERE m.site_code = v.site_code AND m.age BETWEEN b.lo AND b.hi) AS BIGINT) AS band_population
FROM vis v JOIN bands b ON b.age_band = v.age_band
