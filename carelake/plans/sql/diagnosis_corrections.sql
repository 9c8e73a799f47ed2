-- Versions of a visit whose diagnosis differs from that of the version before.
WITH version AS (
  SELECT encounter_id, loaded_at, min(nullif(upper(trim(dx_code)), '')) AS dx FROM encounters GROUP BY 1, 2
),
placed AS (
  SELECT *, lag(dx) OVER w AS old_dx, row_number() OVER w AS place FROM version WINDOW w AS (PARTITION BY encounter_id ORDER BY loaded_at)
),
changed AS (SELECT * FROM placed WHERE place > 1 AND dx IS DISTINCT FROM old_dx)
SELECT encounter_id, loaded_at AS corrected_at, old_dx, dx AS new_dx,
  CAST(loaded_at = max(loaded_at) OVER (PARTITION BY encounter_id) AS INTEGER) AS latest
FROM changed
