-- Cases started per header process and month with cancelled and still-open counts.
WITH c AS (SELECT case_id, process_id, strftime(started_at, '%m-%Y') AS month, CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END AS is_open, CASE WHEN cancelled_at IS NULL THEN NULL ELSE CAST(cancelled_at AS DATE) <> DATE '1900-01-01' END AS is_cancelled FROM cases)
SELECT c.process_id, c.month, p.process, count(DISTINCT c.case_id) AS cases,
       count(DISTINCT CASE WHEN c.is_cancelled THEN c.case_id END) AS cancelled,
       count(DISTINCT CASE WHEN c.is_open THEN c.case_id END) AS still_open
FROM c LEFT JOIN processes p ON p.process_id = c.process_id
GROUP BY c.process_id, c.month, p.process
