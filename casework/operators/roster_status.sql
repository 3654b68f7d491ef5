-- One status per folded analyst and clean group of the newest roster load.
SELECT translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS analyst_key, upper(trim(route_group, ' ')) AS group_key,
       CASE WHEN bool_or(status = 'REASSIGN') THEN 'REASSIGN' WHEN bool_or(status = 'ACTIVE') THEN 'ACTIVE' ELSE min(status) END AS status
FROM (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)) r
WHERE analyst IS NOT NULL AND route_group IS NOT NULL
GROUP BY 1, 2
