-- The four assignment passes in order over the given ledger: the new ledger.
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
slots AS (
  SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, min(analyst) AS spelling FROM r
  WHERE status = 'ACTIVE' AND analyst IS NOT NULL AND route_group IS NOT NULL GROUP BY 1, 2
),
l0 AS (SELECT case_id, analyst, route_group, phase, origin, assigned_at, updated_at, reason, risk, FALSE AS changed FROM ledger),
p1 AS (
  SELECT e.case_id, lh.agent AS analyst, e.route_group, 'RETURN' AS phase, 'LAST_HANDLER' AS origin, TIMESTAMPTZ '2025-03-12 15:00:00+00' AS assigned_at,
         TIMESTAMPTZ '2025-03-12 15:00:00+00' AS updated_at, CAST(NULL AS VARCHAR) AS reason, CAST(NULL AS VARCHAR) AS risk, TRUE AS changed
  FROM elig e JOIN lh ON lh.case_id = e.case_id
  WHERE EXISTS (SELECT 1 FROM r WHERE r.status IN ('ACTIVE', 'PAUSED') AND r.route_group = e.route_group AND r.analyst = lh.agent)
),
l1 AS (SELECT * FROM l0 UNION ALL SELECT * FROM p1),
p2 AS (
  SELECT e.case_id, e.current_agent AS analyst, e.route_group, 'RETURN' AS phase, 'CURRENT_HOLDER' AS origin, TIMESTAMPTZ '2025-03-12 15:00:00+00' AS assigned_at,
         TIMESTAMPTZ '2025-03-12 15:00:00+00' AS updated_at, 'Kept with the agent holding its current activity: ' || e.current_agent AS reason,
         CAST(NULL AS VARCHAR) AS risk, TRUE AS changed
  FROM elig e
  WHERE e.case_id NOT IN (SELECT case_id FROM p1)
    AND e.current_agent IS NOT NULL AND upper(trim(e.current_agent, ' ')) <> 'NAO INFORMADO'
    AND EXISTS (SELECT 1 FROM r WHERE r.status IN ('ACTIVE', 'PAUSED') AND r.route_group = e.route_group
                AND upper(trim(r.analyst, ' ')) = upper(trim(e.current_agent, ' ')))
),
l2 AS (SELECT * FROM l1 UNION ALL SELECT * FROM p2),
wl2 AS (
  SELECT s.g, s.a, s.spelling, coalesce(ld.n, 0) AS load,
         avg(coalesce(ld.n, 0)) OVER (PARTITION BY s.g) AS mean_load,
         count(*) OVER (PARTITION BY s.g) AS size,
         row_number() OVER (PARTITION BY s.g ORDER BY coalesce(ld.n, 0), s.a) AS pos
  FROM slots s LEFT JOIN (
    SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, count(*) AS n FROM l2
    WHERE case_id IN (SELECT case_id FROM o) GROUP BY 1, 2
  ) ld ON ld.g = s.g AND ld.a = s.a
),
k3 AS (
  SELECT case_id, route_group, translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, row_number() OVER (PARTITION BY translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') ORDER BY case_id) AS k
  FROM elig WHERE case_id NOT IN (SELECT case_id FROM p1) AND case_id NOT IN (SELECT case_id FROM p2)
),
p3 AS (
  SELECT k3.case_id, w.spelling AS analyst, k3.route_group, 'NEW' AS phase, 'ROUND_ROBIN' AS origin, TIMESTAMPTZ '2025-03-12 15:00:00+00' AS assigned_at,
         TIMESTAMPTZ '2025-03-12 15:00:00+00' AS updated_at,
         CASE WHEN w.load < w.mean_load THEN 'Dealt while below the group mean: load ' || CAST(w.load AS VARCHAR) || ' vs mean '
              || CAST(CAST(round(CAST(w.mean_load AS DECIMAL(30, 10)), 2) AS DECIMAL(30, 2)) AS VARCHAR) END AS reason,
         CAST(NULL AS VARCHAR) AS risk, TRUE AS changed
  FROM k3 JOIN wl2 w ON w.g = k3.g AND w.pos = ((k3.k - 1) % w.size) + 1
),
l3 AS (SELECT * FROM l2 UNION ALL SELECT * FROM p3),
wl3 AS (
  SELECT s.g, s.a, s.spelling, coalesce(ld.n, 0) AS load,
         avg(coalesce(ld.n, 0)) OVER (PARTITION BY s.g) AS mean_load,
         count(*) OVER (PARTITION BY s.g) AS size,
         row_number() OVER (PARTITION BY s.g ORDER BY coalesce(ld.n, 0), s.a) AS pos
  FROM slots s LEFT JOIN (
    SELECT translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(analyst, ' ')) AS a, count(*) AS n FROM l3
    WHERE case_id IN (SELECT case_id FROM o) GROUP BY 1, 2
  ) ld ON ld.g = s.g AND ld.a = s.a
),
cand AS (
  SELECT l.*, translate(upper(trim(l.route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS g, upper(trim(l.analyst, ' ')) AS owner_key
  FROM l3 l JOIN cur ON cur.case_id = l.case_id AND cur.team = 'NÚCLEO NACIONAL DE CASOS' JOIN rg ON rg.case_id = l.case_id
  WHERE l.case_id IN (SELECT case_id FROM o) AND translate(upper(trim(l.route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') = translate(upper(trim(rg.route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')
    AND EXISTS (SELECT 1 FROM r WHERE r.status = 'REASSIGN' AND upper(trim(r.analyst, ' ')) = upper(trim(l.analyst, ' '))
                AND translate(upper(trim(r.route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') = translate(upper(trim(l.route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC'))
),
k4 AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY case_id) AS k FROM cand),
p4 AS (
  SELECT k4.case_id, w.a AS analyst, 'REASSIGNED' AS phase, 'REBALANCE' AS origin,
         'Handed over from ' || coalesce(k4.analyst, 'NULL') || ' (phase ' || coalesce(k4.phase, 'NULL') || ', origin '
           || coalesce(k4.origin, 'NULL') || ', group ' || coalesce(k4.route_group, 'NULL') || ')' AS reason
  FROM k4 JOIN wl3 w ON w.g = k4.g AND w.pos = ((k4.k - 1) % w.size) + 1
  WHERE w.a <> k4.owner_key
),
l4 AS (
  SELECT l.case_id, coalesce(p4.analyst, l.analyst) AS analyst, l.route_group, coalesce(p4.phase, l.phase) AS phase,
         coalesce(p4.origin, l.origin) AS origin, l.assigned_at,
         CASE WHEN p4.case_id IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2025-03-12 15:00:00+00' END AS updated_at,
         CASE WHEN p4.case_id IS NULL THEN l.reason ELSE p4.reason END AS reason, l.risk,
         l.changed OR p4.case_id IS NOT NULL AS changed
  FROM l3 l LEFT JOIN p4 ON p4.case_id = l.case_id
)
SELECT case_id, analyst, route_group, phase, origin, assigned_at, updated_at, reason, risk FROM l4
