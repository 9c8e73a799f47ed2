-- Members per month, site, sex and year of age, with running totals; ALL rows sum over sites and sexes.
WITH listed AS (
  SELECT period, site_code, trim(patient_id) AS patient_id,
    CASE WHEN upper(trim(sex)) IN ('F', 'M') THEN upper(trim(sex)) ELSE 'U' END AS sex,
    CASE WHEN birth_date <= period THEN date_part('year', age(period, birth_date)) END AS age
  FROM roster
),
member AS (SELECT period, site_code, patient_id, min(sex) AS sex, CAST(max(age) AS INTEGER) AS age FROM listed GROUP BY 1, 2, 3),
spread AS (
  SELECT m.period, s.site_code, x.sex, m.age FROM member m,
    LATERAL (SELECT unnest([m.site_code, 'ALL']) AS site_code) s, LATERAL (SELECT unnest([m.sex, 'ALL']) AS sex) x
),
counted AS (SELECT period, site_code, sex, age, count(*) AS members FROM spread GROUP BY ALL)
SELECT period, site_code, sex, age, members, CASE WHEN age IS NOT NULL THEN CAST(
  (SELECT sum(o.members) FROM counted o WHERE o.period = c.period AND o.site_code = c.site_code AND o.sex = c.sex AND o.age <= c.age)
  AS BIGINT) END AS up_to_age
FROM counted c
