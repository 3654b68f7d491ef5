-- The last handler's three most recent distinct history steps per case.
WITH names AS (SELECT DISTINCT translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS k FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster) AND analyst IS NOT NULL),
h AS (
  SELECT a.*, g.agent, translate(upper(trim(g.agent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS k, (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AS closed, coalesce(CAST(a.ended_at AS DATE) = DATE '1900-01-01', FALSE) AS open_step
  FROM activities a JOIN agents g ON g.agent_id = a.agent_id
  WHERE a.description IS NOT NULL AND a.description <> 'ABERTURA' AND translate(upper(trim(g.agent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') IN (SELECT k FROM names)
),
top AS (
  SELECT * FROM (
    SELECT case_id, agent_id, agent, open_step,
           row_number() OVER (PARTITION BY case_id ORDER BY closed DESC, CASE WHEN closed THEN ended_at END DESC NULLS LAST, ended_at IS NULL,
                              started_at DESC NULLS LAST, type_id DESC NULLS LAST, agent_id DESC NULLS LAST) AS rn
    FROM h
  ) WHERE rn = 1
),
steps AS (
  SELECT DISTINCT h.case_id, h.type_id, h.agent_id, h.description, h.started_at, h.due_at, h.ended_at, h.closing_note, h.updated_at
  FROM h JOIN top t ON t.case_id = h.case_id AND t.agent_id = h.agent_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY started_at DESC NULLS LAST, type_id DESC NULLS LAST, ended_at DESC NULLS LAST) AS rnk
  FROM steps
)
SELECT case_id, CAST(rnk AS INTEGER) AS rank, type_id, started_at, CASE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') THEN ended_at END AS ended_at
FROM ranked WHERE rnk <= 3
