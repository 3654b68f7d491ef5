-- Per case, the agent of the latest closed, non-opening home-team activity.
SELECT case_id, agent_id, agent AS handler, ended_at FROM (
  SELECT a.case_id, a.agent_id, g.agent, a.ended_at,
         row_number() OVER (PARTITION BY a.case_id ORDER BY a.ended_at DESC, a.type_id DESC, a.agent_id DESC) AS rn
  FROM activities a
  JOIN activity_types ty ON ty.type_id = a.type_id
  JOIN teams t ON t.team_id = ty.team_id
  JOIN agents g ON g.agent_id = a.agent_id
  WHERE (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AND a.description IS NOT NULL AND a.description <> 'ABERTURA' AND t.team = 'NÚCLEO NACIONAL DE CASOS'
) WHERE rn = 1
