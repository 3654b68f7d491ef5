-- CRM request digests per raw customer key, open requests starred.
WITH c AS (
  SELECT customer_key, array_to_string(list_transform(string_split(trim(reason, ' '), ' '), lambda w: CASE WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Nip' THEN 'NIP' WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Gih' THEN 'GIH' ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ') AS label, CAST(request_id AS VARCHAR) AS item,
         coalesce(CAST(timezone('UTC', closed_at) AS DATE) = DATE '1900-01-01' AND CAST(timezone('UTC', sla_exit_at) AS DATE) = DATE '1900-01-01', FALSE) AS starred
  FROM contacts WHERE customer_key IS NOT NULL AND reason IS NOT NULL
),
i AS (SELECT customer_key, label, item, bool_or(starred) AS starred FROM c GROUP BY customer_key, label, item),
l AS (
  SELECT customer_key, label, count(*) AS n, list_sort(list(CASE WHEN starred THEN '*' || item ELSE item END)) AS ids
  FROM i GROUP BY customer_key, label
)
SELECT customer_key,
       string_agg(label || ' x ' || CAST(n AS VARCHAR), ', ' ORDER BY n DESC, label) AS summary,
       string_agg(label || ' - ' || array_to_string(ids, '; '), chr(10) || chr(10) ORDER BY n DESC, label) AS detail
FROM l GROUP BY customer_key
