-- Ledger rows of cases that are not open, with why.
WITH o AS (SELECT case_id, CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END AS is_open, CASE WHEN cancelled_at IS NULL THEN NULL ELSE CAST(cancelled_at AS DATE) <> DATE '1900-01-01' END AS is_cancelled FROM cases)
SELECT l.case_id, l.analyst, l.route_group,
       CASE WHEN o.case_id IS NULL THEN 'MISSING' WHEN o.is_cancelled THEN 'CANCELLED' WHEN NOT o.is_open THEN 'CLOSED'
            WHEN o.is_open IS NULL THEN 'UNKNOWN' END AS state
FROM ledger l LEFT JOIN o ON o.case_id = l.case_id
WHERE o.is_open IS NULL OR NOT o.is_open
