-- Distinct open steps per team by day-level deadline bucket.
WITH s AS (
  SELECT case_id, type_id, started_at, agent_id, max(due_at) AS due_at FROM activities
  WHERE CAST(ended_at AS DATE) = DATE '1900-01-01' GROUP BY case_id, type_id, started_at, agent_id
),
b AS (
  SELECT s.started_at, tm.team, CASE WHEN s.due_at IS NULL THEN NULL WHEN DATE '2025-03-12' > CAST(s.due_at AS DATE) THEN 'OVERDUE' WHEN CAST(s.due_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(s.due_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END AS bucket
  FROM s LEFT JOIN activity_types ty ON ty.type_id = s.type_id LEFT JOIN teams tm ON tm.team_id = ty.team_id
)
SELECT team, count(*) AS open_steps,
       count(*) FILTER (WHERE bucket = 'OVERDUE') AS overdue, count(*) FILTER (WHERE bucket = 'DUE_TODAY') AS due_today,
       count(*) FILTER (WHERE bucket = 'DUE_TOMORROW') AS due_tomorrow, count(*) FILTER (WHERE bucket = 'ON_TIME') AS on_time,
       min(started_at) AS oldest_start
FROM b GROUP BY team
