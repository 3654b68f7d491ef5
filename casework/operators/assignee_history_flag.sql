-- Whether each ledger assignee closed real home-team work on the case.
SELECT l.case_id, EXISTS (
  SELECT 1 FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN teams t ON t.team_id = ty.team_id
  JOIN agents g ON g.agent_id = a.agent_id
  WHERE a.case_id = l.case_id AND (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AND a.description IS NOT NULL AND a.description <> 'ABERTURA'
    AND t.team = 'NÚCLEO NACIONAL DE CASOS' AND upper(trim(g.agent, ' ')) = upper(trim(l.analyst, ' '))
) AS has_history
FROM ledger l
