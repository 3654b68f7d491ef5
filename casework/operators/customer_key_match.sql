-- Raw customer keys resolved ignoring leading zeros.
WITH k AS (SELECT case_id, CASE WHEN ltrim(customer_key, '0') = '' THEN '0' ELSE ltrim(customer_key, '0') END AS key_stripped FROM cases WHERE customer_key IS NOT NULL),
cu AS (SELECT CASE WHEN ltrim(customer_key, '0') = '' THEN '0' ELSE ltrim(customer_key, '0') END AS ks, min(customer_key) AS m FROM customers WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT k.case_id, k.key_stripped,
       CASE WHEN length(k.key_stripped) >= 9 THEN k.key_stripped ELSE lpad(k.key_stripped, 9, '0') END AS key_padded,
       cu.m AS customer_key_matched
FROM k LEFT JOIN cu ON cu.ks = k.key_stripped
