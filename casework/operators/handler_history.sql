-- Last handler on the roster per case, their last close, and the assignee's last close.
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
)
SELECT t.case_id, t.agent AS last_handler, t.open_step AS handler_open,
       (SELECT max(h.ended_at) FROM h WHERE h.case_id = t.case_id AND h.agent_id = t.agent_id AND h.closed) AS last_handler_close,
       (SELECT max(h.ended_at) FROM h JOIN ledger l ON l.case_id = h.case_id
        WHERE h.case_id = t.case_id AND h.closed AND h.k = translate(upper(trim(l.analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')) AS assignee_last_close
FROM top t
