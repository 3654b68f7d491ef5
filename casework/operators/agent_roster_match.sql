-- Agents matched to newest-roster analysts under exact, clean and folded equality.
WITH r AS (SELECT DISTINCT analyst FROM (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)) x WHERE analyst IS NOT NULL)
SELECT g.agent_id, g.agent,
       EXISTS (SELECT 1 FROM r WHERE r.analyst = g.agent) AS exact,
       EXISTS (SELECT 1 FROM r WHERE upper(trim(r.analyst, ' ')) = upper(trim(g.agent, ' '))) AS clean,
       EXISTS (SELECT 1 FROM r WHERE translate(upper(trim(r.analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') = translate(upper(trim(g.agent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')) AS folded
FROM agents g
WHERE g.agent IS NOT NULL
