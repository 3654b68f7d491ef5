-- Digests of each customer's non-cancelled cases by process label, open cases starred.
WITH c AS (
  SELECT CASE WHEN ltrim(c.customer_key, '0') = '' THEN '0' ELSE ltrim(c.customer_key, '0') END AS customer, array_to_string(list_transform(string_split(trim(p.process, ' '), ' '), lambda w: CASE WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Nip' THEN 'NIP' WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Gih' THEN 'GIH' ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ') AS label, CAST(c.case_id AS VARCHAR) AS item,
         coalesce(CAST(c.ended_at AS DATE) = DATE '1900-01-01', FALSE) AS starred
  FROM cases c JOIN processes p ON p.process_id = c.process_id
  WHERE c.customer_key IS NOT NULL AND CAST(c.cancelled_at AS DATE) = DATE '1900-01-01' AND p.process IS NOT NULL
),
i AS (SELECT customer, label, item, bool_or(starred) AS starred FROM c GROUP BY customer, label, item),
l AS (
  SELECT customer, label, count(*) AS n, list_sort(list(CASE WHEN starred THEN '*' || item ELSE item END)) AS ids
  FROM i GROUP BY customer, label
)
SELECT customer,
       string_agg(label || ' x ' || CAST(n AS VARCHAR), ', ' ORDER BY n DESC, label) AS summary,
       string_agg(label || ' - ' || array_to_string(ids, '; '), chr(10) ORDER BY n DESC, label) AS detail
FROM l GROUP BY customer
