-- The ledger with each classified case's risk copied in, NULL included.
SELECT l.case_id, l.analyst, l.route_group, l.phase, l.origin, l.assigned_at, l.updated_at, l.reason,
       CASE WHEN cls.case_id IS NOT NULL THEN cls.risk ELSE l.risk END AS risk
FROM ledger l LEFT JOIN (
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
c AS (
  SELECT customer_key, array_to_string(list_transform(string_split(trim(reason, ' '), ' '), lambda w: CASE WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Nip' THEN 'NIP' WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Gih' THEN 'GIH' ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ') AS label, CAST(request_id AS VARCHAR) AS item,
         coalesce(CAST(timezone('UTC', closed_at) AS DATE) = DATE '1900-01-01' AND CAST(timezone('UTC', sla_exit_at) AS DATE) = DATE '1900-01-01', FALSE) AS starred
  FROM contacts WHERE customer_key IS NOT NULL AND reason IS NOT NULL
),
i AS (SELECT customer_key, label, item, bool_or(starred) AS starred FROM c GROUP BY customer_key, label, item),
l AS (
  SELECT customer_key, label, count(*) AS n, list_sort(list(CASE WHEN starred THEN '*' || item ELSE item END)) AS ids
  FROM i GROUP BY customer_key, label
),
cdig AS (SELECT customer_key,
       string_agg(label || ' x ' || CAST(n AS VARCHAR), ', ' ORDER BY n DESC, label) AS summary,
       string_agg(label || ' - ' || array_to_string(ids, '; '), chr(10) || chr(10) ORDER BY n DESC, label) AS detail
FROM l GROUP BY customer_key),
hc AS (
  SELECT CASE WHEN ltrim(c.customer_key, '0') = '' THEN '0' ELSE ltrim(c.customer_key, '0') END AS customer, array_to_string(list_transform(string_split(trim(p.process, ' '), ' '), lambda w: CASE WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Nip' THEN 'NIP' WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Gih' THEN 'GIH' ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ') AS label, CAST(c.case_id AS VARCHAR) AS item,
         coalesce(CAST(c.ended_at AS DATE) = DATE '1900-01-01', FALSE) AS starred
  FROM cases c JOIN processes p ON p.process_id = c.process_id
  WHERE c.customer_key IS NOT NULL AND CAST(c.cancelled_at AS DATE) = DATE '1900-01-01' AND p.process IS NOT NULL
),
hi AS (SELECT customer, label, item, bool_or(starred) AS starred FROM hc GROUP BY customer, label, item),
hl AS (
  SELECT customer, label, count(*) AS n, list_sort(list(CASE WHEN starred THEN '*' || item ELSE item END)) AS ids
  FROM hi GROUP BY customer, label
),
hdig AS (SELECT customer,
       string_agg(label || ' x ' || CAST(n AS VARCHAR), ', ' ORDER BY n DESC, label) AS summary,
       string_agg(label || ' - ' || array_to_string(ids, '; '), chr(10) ORDER BY n DESC, label) AS detail
FROM hl GROUP BY customer),
j AS (
  SELECT wn.case_id, wn.plan, wn.process, concat_ws(chr(10), cdig.detail, hdig.detail) AS details
  FROM wn LEFT JOIN cdig ON cdig.customer_key = wn.customer_key
  LEFT JOIN hdig ON hdig.customer = CASE WHEN ltrim(wn.customer_key, '0') = '' THEN '0' ELSE ltrim(wn.customer_key, '0') END
),
k AS (
  SELECT j.*, lower(regexp_extract(j.process, '^[^\p{L}]*([^\s:;,\-]*)', 1)) AS word,
         len(list_filter(string_split(j.details, chr(10)), lambda x: x <> '' AND lower(regexp_extract(x, '^[^\p{L}]*([^\s:;,\-]*)', 1)) = lower(regexp_extract(j.process, '^[^\p{L}]*([^\s:;,\-]*)', 1)))) AS repeats
  FROM j
),
names AS (SELECT DISTINCT translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS k FROM r WHERE analyst IS NOT NULL),
h AS (
  SELECT a.*, g.agent AS hagent, translate(upper(trim(g.agent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS k, (a.ended_at IS NOT NULL AND CAST(a.ended_at AS DATE) <> DATE '1900-01-01') AS closed
  FROM activities a JOIN agents g ON g.agent_id = a.agent_id
  WHERE a.description IS NOT NULL AND a.description <> 'ABERTURA' AND translate(upper(trim(g.agent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') IN (SELECT k FROM names)
),
top AS (
  SELECT * FROM (
    SELECT case_id, agent_id, hagent,
           row_number() OVER (PARTITION BY case_id ORDER BY closed DESC, CASE WHEN closed THEN ended_at END DESC NULLS LAST, ended_at IS NULL,
                              started_at DESC NULLS LAST, type_id DESC NULLS LAST, agent_id DESC NULLS LAST) AS rn
    FROM h
  ) WHERE rn = 1
),
rs AS (
  SELECT translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS analyst_key, upper(trim(route_group, ' ')) AS group_key,
         CASE WHEN bool_or(status = 'REASSIGN') THEN 'REASSIGN' WHEN bool_or(status = 'ACTIVE') THEN 'ACTIVE' ELSE min(status) END AS status
  FROM r WHERE analyst IS NOT NULL AND route_group IS NOT NULL GROUP BY 1, 2
),
act AS (SELECT DISTINCT translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS a, upper(trim(route_group, ' ')) AS g FROM r
        WHERE status = 'ACTIVE' AND analyst IS NOT NULL AND route_group IS NOT NULL),
wg AS (
  SELECT case_id, translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS ak, upper(trim(process, ' ')) AS g FROM wn
  UNION SELECT case_id, translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AS ak, upper(trim(complement, ' ')) AS g FROM wn
),
sh AS (
  SELECT DISTINCT wg.case_id FROM wg JOIN top t ON t.case_id = wg.case_id
  JOIN act a1 ON a1.a = wg.ak AND a1.g = wg.g JOIN act a2 ON a2.a = translate(upper(trim(t.hagent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AND a2.g = wg.g
  WHERE translate(upper(trim(t.hagent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') <> wg.ak
),
rep AS (
  SELECT DISTINCT wg.case_id FROM wg JOIN top t ON t.case_id = wg.case_id
  JOIN rs ON rs.analyst_key = translate(upper(trim(t.hagent, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') AND rs.group_key = wg.g AND rs.status = 'REASSIGN'
),
mine AS (SELECT DISTINCT h.case_id FROM h JOIN ledger l ON l.case_id = h.case_id WHERE h.k = translate(upper(trim(l.analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')),
gone AS (
  SELECT DISTINCT wg.case_id FROM wg JOIN rs ON rs.analyst_key = wg.ak AND rs.group_key = wg.g AND rs.status = 'REASSIGN'
),
biz AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-03-11', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT h FROM hol)
),
lrules(rule_no, pattern) AS (VALUES (0, '%NIP%NAO ASSISTENCIAL%'), (1, '%OUVIDORIA%'), (2, '%REDES SOCIAIS%'),
                                        (3, '%NIP%ASSISTENCIAL%'), (4, '%ENTIDADES DE CLASSE%')),
lfields(rule_no, process_id, state_field, city_field) AS (VALUES (0, 2202, 431, 432), (1, 1101, 411, 412), (1, 1102, 411, 412),
       (1, 1103, 411, 412), (2, 4402, 451, 452), (3, 2201, 421, 422), (4, 3301, 441, 442), (4, 3302, 441, 442)),
lc AS (
  SELECT c.case_id, (SELECT min(rule_no) FROM lrules x WHERE translate(upper(trim(p.process, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') LIKE x.pattern) AS rule_no
  FROM cases c LEFT JOIN processes p ON p.process_id = c.process_id
),
lv AS (
  SELECT f.case_id, fl.rule_no,
         max(CASE WHEN f.field_id = fl.state_field THEN trim(f.value, ' ') END) AS st,
         max(CASE WHEN f.field_id = fl.city_field THEN trim(f.value, ' ') END) AS ci
  FROM form_values f JOIN lfields fl ON fl.process_id = f.process_id AND f.field_id IN (fl.state_field, fl.city_field)
  WHERE f.value IS NOT NULL AND f.case_id IN (SELECT case_id FROM activities WHERE description = 'ABERTURA')
  GROUP BY f.case_id, fl.rule_no
),
loc AS (
  SELECT lc.case_id, CASE WHEN lc.rule_no IS NULL THEN 'NOT SPECIFIED' ELSE lv.st END AS state,
         CASE WHEN lc.rule_no IS NULL THEN 'NOT SPECIFIED' ELSE lv.ci END AS city
  FROM lc LEFT JOIN lv ON lv.case_id = lc.case_id AND lv.rule_no = lc.rule_no
),
scope AS (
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
bo AS (
  SELECT s.case_id, ch.team AS breach_team,
         CASE WHEN ch.team IS NULL OR contains(ch.team, 'NÚCLEO NACIONAL DE CASOS') THEN 'YES' ELSE 'NO' END AS breach_home
  FROM scope s LEFT JOIN ch ON ch.case_id = s.case_id
),
hand AS (
  SELECT t.case_id, t.hagent AS handler,
         x.open_step AS handler_open,
         (SELECT max(h.ended_at) FROM h WHERE h.case_id = t.case_id AND h.agent_id = t.agent_id AND h.closed) AS handler_close,
         (SELECT max(h.ended_at) FROM h JOIN ledger l ON l.case_id = h.case_id
          WHERE h.case_id = t.case_id AND h.closed AND h.k = translate(upper(trim(l.analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')) AS assignee_close
  FROM top t JOIN (
    SELECT case_id, open_step, started_at FROM (
      SELECT case_id, coalesce(CAST(ended_at AS DATE) = DATE '1900-01-01', FALSE) AS open_step, started_at,
             row_number() OVER (PARTITION BY case_id ORDER BY closed DESC, CASE WHEN closed THEN ended_at END DESC NULLS LAST, ended_at IS NULL,
                                started_at DESC NULLS LAST, type_id DESC NULLS LAST, agent_id DESC NULLS LAST) AS rn
      FROM h
    ) WHERE rn = 1
  ) x ON x.case_id = t.case_id
),
fin AS (
  SELECT wn.*, k.details, CASE WHEN wn.customer_key <> 'NAO INFORMADO' THEN cdig.detail END AS contact_detail,
         CASE WHEN wn.customer_key <> 'NAO INFORMADO' THEN hdig.detail END AS history_detail,
         CASE WHEN coalesce(regexp_matches(upper(wn.plan), '(^|[^\p{L}\p{N}])(BLACK|ONE)([^\p{L}\p{N}]|$)'), FALSE) THEN 'PREMIUM'
              WHEN coalesce(contains(upper(k.details), 'JUDICIAL'), FALSE) THEN 'LITIGATION'
              WHEN k.word <> '' AND k.repeats > 1 THEN 'REPEAT' END AS risk,
         CASE WHEN wn.case_id IN (SELECT case_id FROM rep) THEN 'REASSIGNED' WHEN wn.case_id IN (SELECT case_id FROM sh) THEN 'SHARED'
              WHEN wn.case_id IN (SELECT case_id FROM mine) THEN 'RETURN' ELSE 'NEW' END AS fphase,
         hand.handler, coalesce(hand.handler_open, FALSE) AS hopen, hand.handler_close, hand.assignee_close,
         (SELECT count(*) FROM biz WHERE biz.d >= CAST(wn.case_started_at AS DATE)) AS age,
         CASE WHEN wn.case_deadline_at IS NULL THEN NULL WHEN date_trunc('minute', wn.case_deadline_at) < TIMESTAMP '2025-03-12 12:00:00' THEN 'OVERDUE' WHEN CAST(wn.case_deadline_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(wn.case_deadline_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END AS case_sla
  FROM wn JOIN k ON k.case_id = wn.case_id
  LEFT JOIN cdig ON cdig.customer_key = wn.customer_key
  LEFT JOIN hdig ON hdig.customer = CASE WHEN ltrim(wn.customer_key, '0') = '' THEN '0' ELSE ltrim(wn.customer_key, '0') END
  LEFT JOIN hand ON hand.case_id = wn.case_id
  WHERE wn.case_id NOT IN (SELECT case_id FROM gone)
),
sent AS (
  SELECT fin.*,
         CASE WHEN fphase = 'REASSIGNED' THEN handler END AS analyst_replaced,
         CASE
           WHEN fphase = 'SHARED' AND hopen THEN 'Shared case: ' || coalesce(handler, 'unknown') || ' has taken the case over in an open step.'
           WHEN fphase = 'SHARED' THEN 'Shared case: last handled by ' || coalesce(handler, 'unknown') || ', last close '
                || coalesce(strftime(handler_close, '%d/%m/%Y %H:%M'), 'not found') || '. Agree with them who continues.'
           WHEN fphase = 'REASSIGNED' THEN 'Reassigned from ' || coalesce(handler, 'unknown') || '. Last close: '
                || CASE WHEN hopen AND assignee_close IS NULL THEN 'open step' ELSE coalesce(strftime(coalesce(assignee_close, handler_close), '%d/%m/%Y %H:%M'), 'not found') END || '.'
           WHEN fphase = 'RETURN' AND assignee_close IS NULL AND hopen THEN 'Returning case, taken on ' || strftime(started_at, '%d/%m/%Y') || '.'
           WHEN fphase = 'RETURN' THEN 'Returning case. Last close: ' || coalesce(strftime(coalesce(assignee_close, handler_close), '%d/%m/%Y %H:%M'), 'not found') || '.'
         END AS sentence
  FROM fin
)
SELECT s.case_id, s.analyst, s.customer_key, s.customer_name, s.plan, s.risk, s.fphase AS phase, s.analyst_replaced, s.process,
       s.complement, loc.state, loc.city, CAST(s.case_started_at AS DATE) AS case_started_date, s.case_deadline_at,
       s.started_at AS activity_started_at, s.due_at AS activity_due_at, s.case_sla, CASE WHEN s.due_at IS NULL THEN NULL WHEN date_trunc('minute', s.due_at) < TIMESTAMP '2025-03-12 12:00:00' THEN 'OVERDUE' WHEN CAST(s.due_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(s.due_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END AS activity_sla,
       coalesce(bo.breach_home, CASE WHEN s.case_sla = 'OVERDUE' THEN 'YES' END) AS breach_home, bo.breach_team,
       CAST(s.age AS INTEGER) AS business_age, s.age > 5 AS backlog,
       trim(regexp_replace(regexp_replace(regexp_replace(coalesce(c.text, ''), '<[^>]*>', ' ', 'g'),
            '[^A-Za-zÀ-ÖØ-öø-ÿ0-9\s]', ' ', 'g'), '\s+', ' ', 'g'), ' ') AS case_text,
       concat_ws(chr(10) || chr(10), s.sentence,
                 'CRM contacts:' || chr(10) || coalesce(s.contact_detail, 'none')
                 || coalesce(chr(10) || chr(10) || chr(10) || 'Case history:' || chr(10) || s.history_detail, '')) AS comment
FROM sent s JOIN cases c ON c.case_id = s.case_id
LEFT JOIN loc ON loc.case_id = s.case_id
LEFT JOIN bo ON bo.case_id = s.case_id
) cls ON cls.case_id = l.case_id
