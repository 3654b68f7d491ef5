-- Open-case load per active slot (folded group, clean analyst) with group mean, size and position.
WITH slots AS (
  SELECT DISTINCT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a FROM (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)) r
  WHERE status = 'ACTIVE' AND analyst IS NOT NULL AND route_group IS NOT NULL
),
o AS (SELECT case_id FROM cases WHERE CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END),
ld AS (SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, count(*) AS n FROM ledger WHERE case_id IN (SELECT case_id FROM o) GROUP BY 1, 2),
w AS (SELECT s.g, s.a, coalesce(ld.n, 0) AS load FROM slots s LEFT JOIN ld ON ld.g = s.g AND ld.a = s.a)
SELECT g AS group_key, a AS analyst_key, CAST(load AS BIGINT) AS load,
       avg(load) OVER (PARTITION BY g) AS mean_load,
       CAST(count(*) OVER (PARTITION BY g) AS INTEGER) AS group_size,
       CAST(row_number() OVER (PARTITION BY g ORDER BY load, a) AS INTEGER) AS position
FROM w
