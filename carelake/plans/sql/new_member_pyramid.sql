-- The 45 band counts over members absent from every site in the previous month ({previous}): reference SQL (DuckDB) for the test of the Spark job; {period} is the 15th of the month.
WITH m AS (
  SELECT site_code, trim(patient_id) AS pid, upper(trim(sex)) AS sex,
    CASE WHEN birth_date IS NULL THEN NULL
         ELSE year(DATE '{period}') - year(birth_date)
              - CASE WHEN month(DATE '{period}') < month(birth_date)
                       OR (month(DATE '{period}') = month(birth_date) AND day(DATE '{period}') < day(birth_date))
                     THEN 1 ELSE 0 END END AS age,
    trim(patient_id) NOT IN (SELECT trim(patient_id) FROM roster WHERE period = DATE '{previous}') AS is_new
  FROM roster WHERE period = DATE '{period}'
),
s AS (
  SELECT site_code,
    count(DISTINCT pid) FILTER (WHERE is_new) AS total,
    count(DISTINCT pid) FILTER (WHERE sex = 'F' AND is_new) AS total_f,
    count(DISTINCT pid) FILTER (WHERE sex = 'M' AND is_new) AS total_m,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 0 AND is_new) AS age_0,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 0 AND sex = 'F' AND is_new) AS age_0_f,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 0 AND sex = 'M' AND is_new) AS age_0_m,
    count(DISTINCT pid) FILTER (WHERE age >= 1 AND age <= 4 AND is_new) AS age_1_4,
    count(DISTINCT pid) FILTER (WHERE age >= 1 AND age <= 4 AND sex = 'F' AND is_new) AS age_1_4_f,
    count(DISTINCT pid) FILTER (WHERE age >= 1 AND age <= 4 AND sex = 'M' AND is_new) AS age_1_4_m,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 4 AND is_new) AS age_0_4,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 4 AND sex = 'F' AND is_new) AS age_0_4_f,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 4 AND sex = 'M' AND is_new) AS age_0_4_m,
    count(DISTINCT pid) FILTER (WHERE age >= 5 AND age <= 14 AND is_new) AS age_5_14,
    count(DISTINCT pid) FILTER (WHERE age >= 5 AND age <= 14 AND sex = 'F' AND is_new) AS age_5_14_f,
    count(DISTINCT pid) FILTER (WHERE age >= 5 AND age <= 14 AND sex = 'M' AND is_new) AS age_5_14_m,
    count(DISTINCT pid) FILTER (WHERE age >= 6 AND age <= 19 AND is_new) AS age_6_19,
    count(DISTINCT pid) FILTER (WHERE age >= 6 AND age <= 19 AND sex = 'F' AND is_new) AS age_6_19_f,
    count(DISTINCT pid) FILTER (WHERE age >= 6 AND age <= 19 AND sex = 'M' AND is_new) AS age_6_19_m,
    count(DISTINCT pid) FILTER (WHERE age >= 15 AND age <= 44 AND is_new) AS age_15_44,
    count(DISTINCT pid) FILTER (WHERE age >= 15 AND age <= 44 AND sex = 'F' AND is_new) AS age_15_44_f,
    count(DISTINCT pid) FILTER (WHERE age >= 15 AND age <= 44 AND sex = 'M' AND is_new) AS age_15_44_m,
    count(DISTINCT pid) FILTER (WHERE age >= 45 AND age <= 59 AND is_new) AS age_45_59,
    count(DISTINCT pid) FILTER (WHERE age >= 45 AND age <= 59 AND sex = 'F' AND is_new) AS age_45_59_f,
    count(DISTINCT pid) FILTER (WHERE age >= 45 AND age <= 59 AND sex = 'M' AND is_new) AS age_45_59_m,
    count(DISTINCT pid) FILTER (WHERE age >= 60 AND is_new) AS age_60_plus,
    count(DISTINCT pid) FILTER (WHERE age >= 60 AND sex = 'F' AND is_new) AS age_60_plus_f,
    count(DISTINCT pid) FILTER (WHERE age >= 60 AND sex = 'M' AND is_new) AS age_60_plus_m,
    count(DISTINCT pid) FILTER (WHERE age >= 12 AND age <= 17 AND is_new) AS age_12_17,
    count(DISTINCT pid) FILTER (WHERE age >= 18 AND age <= 28 AND is_new) AS age_18_28,
    count(DISTINCT pid) FILTER (WHERE age >= 29 AND age <= 59 AND is_new) AS age_29_59,
    count(DISTINCT pid) FILTER (WHERE age >= 15 AND age <= 19 AND sex = 'F' AND is_new) AS f_15_19,
    count(DISTINCT pid) FILTER (WHERE age >= 15 AND age <= 49 AND sex = 'F' AND is_new) AS f_15_49,
    count(DISTINCT pid) FILTER (WHERE age >= 10 AND age <= 49 AND sex = 'F' AND is_new) AS f_10_49,
    count(DISTINCT pid) FILTER (WHERE age >= 10 AND age <= 14 AND sex = 'F' AND is_new) AS f_10_14,
    count(DISTINCT pid) FILTER (WHERE age >= 14 AND age <= 49 AND sex = 'F' AND is_new) AS f_14_49,
    count(DISTINCT pid) FILTER (WHERE age >= 18 AND is_new) AS age_18_plus,
    count(DISTINCT pid) FILTER (WHERE age >= 6 AND age <= 10 AND is_new) AS age_6_10,
    count(DISTINCT pid) FILTER (WHERE age >= 18 AND age <= 85 AND is_new) AS age_18_85,
    count(DISTINCT pid) FILTER (WHERE age >= 40 AND is_new) AS age_40_plus,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 17 AND is_new) AS age_0_17,
    count(DISTINCT pid) FILTER (WHERE age >= 18 AND sex = 'F' AND is_new) AS f_18_plus,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 40 AND is_new) AS age_0_40,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 2 AND is_new) AS age_0_2,
    count(DISTINCT pid) FILTER (WHERE age >= 0 AND age <= 15 AND is_new) AS age_0_15,
    count(DISTINCT pid) FILTER (WHERE age >= 65 AND is_new) AS age_65_plus
  FROM m GROUP BY site_code
)
SELECT DATE '{period}' AS period, s.site_code, c.label AS site_name, s.total, s.total_f, s.total_m, s.age_0, s.age_0_f, s.age_0_m, s.age_1_4, s.age_1_4_f, s.age_1_4_m, s.age_0_4, s.age_0_4_f, s.age_0_4_m, s.age_5_14, s.age_5_14_f, s.age_5_14_m, s.age_6_19, s.age_6_19_f, s.age_6_19_m, s.age_15_44, s.age_15_44_f, s.age_15_44_m, s.age_45_59, s.age_45_59_f, s.age_45_59_m, s.age_60_plus, s.age_60_plus_f, s.age_60_plus_m, s.age_12_17, s.age_18_28, s.age_29_59, s.f_15_19, s.f_15_49, s.f_10_49, s.f_10_14, s.f_14_49, s.age_18_plus, s.age_6_10, s.age_18_85, s.age_40_plus, s.age_0_17, s.f_18_plus, s.age_0_40, s.age_0_2, s.age_0_15, s.age_65_plus
FROM s LEFT JOIN (SELECT DISTINCT code, label FROM codebook WHERE code_system = 'site') c ON c.code = s.site_code
UNION ALL
SELECT DATE '{period}', 'ALL', 'ALL', CAST(sum(total) AS BIGINT), CAST(sum(total_f) AS BIGINT), CAST(sum(total_m) AS BIGINT), CAST(sum(age_0) AS BIGINT), CAST(sum(age_0_f) AS BIGINT), CAST(sum(age_0_m) AS BIGINT), CAST(sum(age_1_4) AS BIGINT), CAST(sum(age_1_4_f) AS BIGINT), CAST(sum(age_1_4_m) AS BIGINT), CAST(sum(age_0_4) AS BIGINT), CAST(sum(age_0_4_f) AS BIGINT), CAST(sum(age_0_4_m) AS BIGINT), CAST(sum(age_5_14) AS BIGINT), CAST(sum(age_5_14_f) AS BIGINT), CAST(sum(age_5_14_m) AS BIGINT), CAST(sum(age_6_19) AS BIGINT), CAST(sum(age_6_19_f) AS BIGINT), CAST(sum(age_6_19_m) AS BIGINT), CAST(sum(age_15_44) AS BIGINT), CAST(sum(age_15_44_f) AS BIGINT), CAST(sum(age_15_44_m) AS BIGINT), CAST(sum(age_45_59) AS BIGINT), CAST(sum(age_45_59_f) AS BIGINT), CAST(sum(age_45_59_m) AS BIGINT), CAST(sum(age_60_plus) AS BIGINT), CAST(sum(age_60_plus_f) AS BIGINT), CAST(sum(age_60_plus_m) AS BIGINT), CAST(sum(age_12_17) AS BIGINT), CAST(sum(age_18_28) AS BIGINT), CAST(sum(age_29_59) AS BIGINT), CAST(sum(f_15_19) AS BIGINT), CAST(sum(f_15_49) AS BIGINT), CAST(sum(f_10_49) AS BIGINT), CAST(sum(f_10_14) AS BIGINT), CAST(sum(f_14_49) AS BIGINT), CAST(sum(age_18_plus) AS BIGINT), CAST(sum(age_6_10) AS BIGINT), CAST(sum(age_18_85) AS BIGINT), CAST(sum(age_40_plus) AS BIGINT), CAST(sum(age_0_17) AS BIGINT), CAST(sum(f_18_plus) AS BIGINT), CAST(sum(age_0_40) AS BIGINT), CAST(sum(age_0_2) AS BIGINT), CAST(sum(age_0_15) AS BIGINT), CAST(sum(age_65_plus) AS BIGINT)
FROM s
