-- Billed lab lines breaking a date, tariff, site or repeat rule, with reasons.
WITH e AS (SELECT l.*, count(*) OVER (PARTITION BY order_no, line_no) AS n FROM lab_lines l),
x AS (
  SELECT order_no, line_no, test_code, list_sort(list_filter([
    CASE WHEN coalesce(try_strptime(trim(entered_text), '%d/%m/%Y %H:%M'),
                       try_strptime(trim(entered_text), '%Y-%m-%d %H:%M:%S')) IS NULL THEN 'bad_date' END,
    CASE WHEN test_code IS NULL OR test_code NOT IN (SELECT code FROM codebook WHERE code_system = 'lab_tariff') THEN 'no_tariff' END,
    CASE WHEN site_text IS NULL OR lower(trim(site_text)) NOT IN
              (SELECT lower(trim(code)) FROM codebook WHERE code_system = 'site_alias') THEN 'unknown_site' END,
    CASE WHEN n > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
  FROM e
)
SELECT * FROM x WHERE len(reasons) > 0
