-- Pass 2 on the given ledger: remaining eligible cases to the agent holding the current step.
WITH r AS (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)),
o AS (SELECT case_id FROM cases WHERE CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END),
cur AS (
  SELECT * FROM (
    SELECT a.case_id, a.agent_id, t.team,
           row_number() OVER (PARTITION BY a.case_id ORDER BY a.started_at DESC, a.type_id DESC, a.agent_id DESC NULLS LAST) AS rn
    FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN teams t ON t.team_id = ty.team_id
    WHERE CAST(a.ended_at AS DATE) = DATE '1900-01-01'
  ) WHERE rn = 1
),
rg AS (
  SELECT f.case_id,
         CASE WHEN f.process IN (SELECT process FROM processes WHERE process_id < 6000) THEN f.process ELSE cp.complement END AS route_group
  FROM (
    SELECT a.case_id, CASE WHEN bool_or(p.process IS NULL) THEN NULL ELSE min(p.process) END AS process
    FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN teams t ON t.team_id = ty.team_id
    LEFT JOIN processes p ON p.process_id = ty.process_id
    WHERE t.team = 'NÚCLEO NACIONAL DE CASOS' GROUP BY a.case_id
  ) f LEFT JOIN cases c ON c.case_id = f.case_id LEFT JOIN complements cp ON cp.complement_id = c.complement_id
),
lh AS (
  SELECT case_id, agent FROM (
    SELECT a.case_id, g.agent,
           row_number() OVER (PARTITION BY a.case_id ORDER BY a.ended_at DESC, a.type_id DESC, a.agent_id DESC) AS rn
    FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN teams t ON t.team_id = ty.team_id
    JOIN agents g ON g.agent_id = a.agent_id
    WHERE (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AND a.description IS NOT NULL AND a.description <> 'ABERTURA' AND t.team = 'NÚCLEO NACIONAL DE CASOS'
  ) WHERE rn = 1
),
elig AS (
  SELECT o.case_id, rg.route_group, g.agent AS current_agent
  FROM o JOIN cur ON cur.case_id = o.case_id AND cur.team = 'NÚCLEO NACIONAL DE CASOS'
  JOIN rg ON rg.case_id = o.case_id AND rg.route_group IS NOT NULL
  LEFT JOIN agents g ON g.agent_id = cur.agent_id
  WHERE o.case_id NOT IN (SELECT case_id FROM ledger)
),
pass1 AS (
  SELECT e.case_id, e.route_group, lh.agent AS analyst FROM elig e JOIN lh ON lh.case_id = e.case_id
  WHERE EXISTS (SELECT 1 FROM r WHERE r.status IN ('ACTIVE', 'PAUSED') AND r.route_group = e.route_group AND r.analyst = lh.agent)
),
slots AS (
  SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, min(analyst) AS spelling FROM r
  WHERE status = 'ACTIVE' AND analyst IS NOT NULL AND route_group IS NOT NULL GROUP BY 1, 2
),
ld AS (SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, count(*) AS n FROM ledger WHERE case_id IN (SELECT case_id FROM o) GROUP BY 1, 2),
wl AS (
  SELECT s.g, s.a, s.spelling, coalesce(ld.n, 0) AS load,
         avg(coalesce(ld.n, 0)) OVER (PARTITION BY s.g) AS mean_load,
         count(*) OVER (PARTITION BY s.g) AS size,
         row_number() OVER (PARTITION BY s.g ORDER BY coalesce(ld.n, 0), s.a) AS pos
  FROM slots s LEFT JOIN ld ON ld.g = s.g AND ld.a = s.a
)
SELECT e.case_id, e.route_group, e.current_agent AS analyst, 'RETURN' AS phase, 'CURRENT_HOLDER' AS origin,
       'Kept with the agent holding its current activity: ' || e.current_agent AS reason,
       TIMESTAMPTZ '2025-03-12 15:00:00+00' AS assigned_at, TIMESTAMPTZ '2025-03-12 15:00:00+00' AS updated_at
FROM elig e
WHERE e.case_id NOT IN (SELECT case_id FROM pass1)
  AND e.current_agent IS NOT NULL AND upper(trim(e.current_agent, ' ')) <> 'NAO INFORMADO'
  AND EXISTS (SELECT 1 FROM r WHERE r.status IN ('ACTIVE', 'PAUSED') AND r.route_group = e.route_group
              AND upper(trim(r.analyst, ' ')) = upper(trim(e.current_agent, ' ')))
