-- Customers (keys without leading zeros) with two or more non-cancelled cases.
WITH c AS (
  SELECT case_id, process_id, started_at, CASE WHEN ltrim(customer_key, '0') = '' THEN '0' ELSE ltrim(customer_key, '0') END AS customer, CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END AS is_open
  FROM cases WHERE customer_key IS NOT NULL AND CAST(cancelled_at AS DATE) = DATE '1900-01-01'
)
SELECT customer, count(DISTINCT case_id) AS n_cases, count(DISTINCT CASE WHEN is_open THEN case_id END) AS n_open,
       count(DISTINCT process_id) AS n_processes, min(started_at) AS first_started, max(started_at) AS last_started
FROM c GROUP BY customer HAVING count(DISTINCT case_id) >= 2
