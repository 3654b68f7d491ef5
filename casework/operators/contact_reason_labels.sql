-- Display labels of CRM reasons with distinct requests and spellings.
SELECT array_to_string(list_transform(string_split(trim(reason, ' '), ' '), lambda w: CASE WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Nip' THEN 'NIP' WHEN upper(left(w, 1)) || lower(substr(w, 2)) = 'Gih' THEN 'GIH' ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ') AS label,
       count(DISTINCT CASE WHEN customer_key IS NOT NULL THEN request_id END) AS n_requests,
       count(DISTINCT reason) AS n_spellings
FROM contacts WHERE reason IS NOT NULL GROUP BY 1
