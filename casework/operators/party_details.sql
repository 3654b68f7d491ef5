-- Customer name and plan by the raw customer key, and the code-name label.
SELECT c.case_id, cu.customer_key IS NOT NULL AS matched, cu.name AS customer_name, cu.plan,
       c.customer_key || ' - ' || c.customer_name AS code_name
FROM cases c LEFT JOIN customers cu ON cu.customer_key = c.customer_key
