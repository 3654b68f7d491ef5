-- Minute-level deadline status of each case and of its current activity.
SELECT c.case_id, CASE WHEN c.deadline_at IS NULL THEN NULL WHEN date_trunc('minute', c.deadline_at) < TIMESTAMP '2025-03-12 12:00:00' THEN 'OVERDUE' WHEN CAST(c.deadline_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(c.deadline_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END AS case_sla, CASE WHEN x.due_at IS NULL THEN NULL WHEN date_trunc('minute', x.due_at) < TIMESTAMP '2025-03-12 12:00:00' THEN 'OVERDUE' WHEN CAST(x.due_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(x.due_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END AS activity_sla
FROM cases c LEFT JOIN (SELECT * FROM (
    SELECT a.case_id, a.type_id, a.agent_id, a.started_at, a.due_at, t.team,
           row_number() OVER (PARTITION BY a.case_id ORDER BY a.started_at DESC, a.type_id DESC, a.agent_id DESC NULLS LAST) AS rn
    FROM activities a
    JOIN activity_types ty ON ty.type_id = a.type_id
    JOIN teams t ON t.team_id = ty.team_id
    WHERE CAST(a.ended_at AS DATE) = DATE '1900-01-01'
  ) WHERE rn = 1) x ON x.case_id = c.case_id
