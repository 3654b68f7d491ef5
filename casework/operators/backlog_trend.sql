-- Daily queue per process, counted case by case for every day.
WITH hol(h) AS ({national_holidays}),
c AS (
  SELECT process_id, CAST(started_at AS DATE) AS s, CAST(deadline_at AS DATE) AS due, ended_at, cancelled_at,
         CASE WHEN CAST(ended_at AS DATE) <> DATE '1900-01-01' THEN CAST(ended_at AS DATE) END AS e,
         CASE WHEN CAST(cancelled_at AS DATE) <> DATE '1900-01-01' THEN CAST(cancelled_at AS DATE) END AS k
  FROM cases WHERE CAST(started_at AS DATE) <> DATE '1900-01-01'
),
span AS (
  SELECT process_id, s, due, CASE WHEN e IS NULL AND k IS NULL THEN DATE '9999-01-01' ELSE greatest(s, least(coalesce(e, k), coalesce(k, e))) END AS closed
  FROM c WHERE e IS NOT NULL OR k IS NOT NULL OR (ended_at IS NOT NULL AND cancelled_at IS NOT NULL)
),
days AS (
  SELECT CAST(d AS DATE) AS day, count(*) FILTER (WHERE dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT h FROM hol))
         OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS business
  FROM generate_series((SELECT CAST(min(s) AS TIMESTAMP) FROM span), TIMESTAMP '2025-03-12', INTERVAL 1 DAY) g(d)
)
SELECT d.day, p.process_id, n.process, count(*) FILTER (WHERE span.s = d.day) AS opened, count(*) FILTER (WHERE closed = d.day) AS closed,
       count(*) FILTER (WHERE closed > d.day) AS open_cases,
       count(*) FILTER (WHERE closed > d.day AND d.business - b.business > 5) AS backlog,
       count(*) FILTER (WHERE closed > d.day AND due < d.day) AS overdue
FROM days d CROSS JOIN (SELECT DISTINCT process_id FROM span) p
LEFT JOIN span ON span.process_id = p.process_id AND span.s <= d.day
LEFT JOIN days b ON b.day = span.s
LEFT JOIN processes n ON n.process_id = p.process_id
GROUP BY d.day, p.process_id, n.process
