-- Moves of cases from one closed step to the next, per process and pair of teams.
WITH s AS (
  SELECT DISTINCT * FROM activities
  WHERE ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01' AND CAST(started_at AS DATE) <> DATE '1900-01-01'
),
o AS (
  SELECT s.*, t.team, row_number() OVER (PARTITION BY case_id ORDER BY started_at, ended_at, s.type_id, agent_id NULLS FIRST) AS i
  FROM s LEFT JOIN activity_types ty ON ty.type_id = s.type_id LEFT JOIN teams t ON t.team_id = ty.team_id
)
SELECT c.process_id, a.team AS from_team, b.team AS to_team, p.process, count(*) AS moves, count(DISTINCT a.case_id) AS cases,
       count(*) FILTER (WHERE a.agent_id = b.agent_id) AS same_agent,
       CAST(sum(greatest(date_sub('minute', a.ended_at, b.started_at), 0)) AS BIGINT) AS total_wait_minutes,
       avg(greatest(date_sub('minute', a.ended_at, b.started_at), 0)) AS mean_wait_minutes
FROM o a JOIN o b ON b.case_id = a.case_id AND b.i = a.i + 1
LEFT JOIN cases c ON c.case_id = a.case_id LEFT JOIN processes p ON p.process_id = c.process_id
GROUP BY c.process_id, a.team, b.team, p.process
