-- The ledger with each worklist case's revised phase, and the specialist override where it applies.
WITH hol(h) AS ({national_holidays}),
r AS (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)),
o AS (SELECT case_id FROM cases WHERE CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END),
wa AS (
  SELECT * FROM (
    SELECT a.*, p.process, t.team,
           row_number() OVER (PARTITION BY a.case_id ORDER BY p.process ASC NULLS FIRST, a.started_at DESC NULLS LAST,
                              a.type_id DESC NULLS LAST, a.agent_id DESC NULLS LAST) AS rn
    FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN teams t ON t.team_id = ty.team_id
    LEFT JOIN processes p ON p.process_id = ty.process_id
    WHERE CAST(a.ended_at AS DATE) = DATE '1900-01-01' AND t.team = 'NÚCLEO NACIONAL DE CASOS' AND ty.process_id < 7000
  ) WHERE rn = 1
),
spec AS (SELECT min(analyst) AS s FROM r WHERE upper(trim(analyst, ' ')) = 'AURÉLIO QUARVELO' AND status = 'ACTIVE' AND contains(upper(route_group), 'NIP')),
reg AS (
  SELECT DISTINCT a.case_id FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id
  JOIN processes p ON p.process_id = ty.process_id WHERE contains(upper(p.process), 'NIP')
),
done AS (
  SELECT DISTINCT a.case_id, upper(trim(g.agent, ' ')) AS k FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id
  JOIN teams t ON t.team_id = ty.team_id JOIN agents g ON g.agent_id = a.agent_id
  WHERE (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AND a.description IS NOT NULL AND a.description <> 'ABERTURA' AND t.team = 'NÚCLEO NACIONAL DE CASOS'
),
base AS (
  SELECT l.case_id, l.analyst, l.reason, l.phase AS lphase, wa.process, wa.team, wa.type_id, wa.started_at, wa.due_at,
         wa.ended_at, wa.closing_note, wa.updated_at, l.assigned_at, c.customer_key, c.started_at AS case_started_at,
         c.deadline_at AS case_deadline_at, cu.name AS customer_name, cu.plan, cp.complement, g.agent,
         CASE WHEN (contains(lower(c.text), 'trans') OR contains(lower(c.text), 'redesignação'))
                   AND l.case_id IN (SELECT case_id FROM reg) THEN (SELECT s FROM spec) END AS specialist,
         EXISTS (SELECT 1 FROM done d WHERE d.case_id = l.case_id AND d.k = upper(trim(l.analyst, ' '))) AS has_hist
  FROM ledger l JOIN o ON o.case_id = l.case_id JOIN wa ON wa.case_id = l.case_id JOIN cases c ON c.case_id = l.case_id
  LEFT JOIN customers cu ON cu.customer_key = c.customer_key LEFT JOIN complements cp ON cp.complement_id = c.complement_id
  LEFT JOIN agents g ON g.agent_id = wa.agent_id
),
w AS (
  SELECT *, coalesce(lphase, 'NEW') AS old_phase,
         CASE WHEN specialist IS NOT NULL THEN 'NEW' WHEN lphase = 'REASSIGNED' THEN 'REASSIGNED'
              WHEN has_hist OR upper(trim(coalesce(agent, ''), ' ')) = upper(trim(coalesce(analyst, ''), ' ')) THEN 'RETURN'
              ELSE coalesce(lphase, 'NEW') END AS phase
  FROM base
),
wn AS (
  SELECT *, CASE WHEN specialist IS NOT NULL THEN 'Case directed to the regulator specialist at the request in its text.' WHEN analyst IS NOT NULL AND phase <> old_phase
                 THEN old_phase || ' -> ' || phase END AS revision_note
  FROM w
),
active AS (SELECT DISTINCT upper(trim(analyst, ' ')) AS k FROM r WHERE status = 'ACTIVE' AND analyst IS NOT NULL)
SELECT l.case_id,
       CASE WHEN wn.specialist IS NOT NULL AND upper(trim(wn.specialist, ' ')) IN (SELECT k FROM active) THEN wn.specialist ELSE l.analyst END AS analyst,
       l.route_group,
       CASE WHEN wn.case_id IS NOT NULL THEN wn.phase ELSE l.phase END AS phase,
       CASE WHEN wn.specialist IS NOT NULL AND upper(trim(wn.specialist, ' ')) IN (SELECT k FROM active) THEN 'SPECIALIST' ELSE l.origin END AS origin,
       l.assigned_at,
       CASE WHEN wn.case_id IS NOT NULL THEN TIMESTAMPTZ '2025-03-12 15:00:00+00' ELSE l.updated_at END AS updated_at,
       CASE WHEN wn.specialist IS NOT NULL AND upper(trim(wn.specialist, ' ')) IN (SELECT k FROM active) THEN 'Case directed to the regulator specialist at the request in its text.' ELSE l.reason END AS reason,
       l.risk
FROM ledger l LEFT JOIN wn ON wn.case_id = l.case_id
