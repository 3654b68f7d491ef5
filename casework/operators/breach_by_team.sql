-- In-scope deadline breaches per charged team, and how many of those cases are open.
WITH scope AS (
  SELECT c.case_id, CAST(c.deadline_at AS DATE) AS dd FROM cases c LEFT JOIN processes p ON p.process_id = c.process_id
  WHERE CAST(c.cancelled_at AS DATE) = DATE '1900-01-01' AND CAST(c.started_at AS DATE) > DATE '2024-12-31'
    AND c.deadline_at < TIMESTAMP '2025-03-12 00:00:00' AND (contains(p.process, 'OUVIDORIA') OR contains(p.process, 'NIP'))
),
late AS (
  SELECT a.case_id, a.type_id, row_number() OVER (PARTITION BY a.case_id ORDER BY a.ended_at, a.type_id DESC, a.agent_id DESC NULLS LAST) AS rn
  FROM activities a JOIN scope s ON s.case_id = a.case_id
  WHERE (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AND CAST(a.ended_at AS DATE) > s.dd
),
ch AS (
  SELECT l.case_id, tm.team FROM late l LEFT JOIN activity_types ty ON ty.type_id = l.type_id
  LEFT JOIN teams tm ON tm.team_id = ty.team_id WHERE l.rn = 1
),
b AS (
  SELECT s.case_id, ch.team AS breach_team,
         CASE WHEN ch.team IS NULL OR contains(ch.team, 'NÚCLEO NACIONAL DE CASOS') THEN 'YES' ELSE 'NO' END AS breach_home
  FROM scope s LEFT JOIN ch ON ch.case_id = s.case_id
),
op AS (SELECT case_id, CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END AS is_open FROM cases)
SELECT b.breach_team, b.breach_home, count(*) AS cases, count(*) FILTER (WHERE op.is_open) AS open_cases
FROM b LEFT JOIN op ON op.case_id = b.case_id GROUP BY b.breach_team, b.breach_home
