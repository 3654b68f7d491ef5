-- Risk level per worklist case: premium plan word, litigation word in the digests, or repeated process lines.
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
)
SELECT case_id,
       CASE WHEN coalesce(regexp_matches(upper(plan), '(^|[^\p{L}\p{N}])(BLACK|ONE)([^\p{L}\p{N}]|$)'), FALSE) THEN 'PREMIUM'
            WHEN coalesce(contains(upper(details), 'JUDICIAL'), FALSE) THEN 'LITIGATION'
            WHEN word <> '' AND repeats > 1 THEN 'REPEAT' END AS risk
FROM k
