-- Per case, the open activity with the latest start (type, then agent, break ties).
SELECT c.case_id, c.type_id, c.agent_id, g.agent, c.team, c.started_at,
       coalesce(c.team = 'NÚCLEO NACIONAL DE CASOS', FALSE) AS is_home
FROM (SELECT * FROM (
    SELECT a.case_id, a.type_id, a.agent_id, a.started_at, a.due_at, t.team,
           row_number() OVER (PARTITION BY a.case_id ORDER BY a.started_at DESC, a.type_id DESC, a.agent_id DESC NULLS LAST) AS rn
    FROM activities a
    JOIN activity_types ty ON ty.type_id = a.type_id
    JOIN teams t ON t.team_id = ty.team_id
    WHERE CAST(a.ended_at AS DATE) = DATE '1900-01-01'
  ) WHERE rn = 1) c
LEFT JOIN agents g ON g.agent_id = c.agent_id
