-- Open and cancelled flags per case; the sentinel date means "not yet", NULL is neither.
SELECT case_id,
       CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' AND CAST(cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (ended_at IS NOT NULL AND CAST(ended_at AS DATE) <> DATE '1900-01-01') OR (cancelled_at IS NOT NULL AND CAST(cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END AS is_open,
       CASE WHEN cancelled_at IS NULL THEN NULL ELSE CAST(cancelled_at AS DATE) <> DATE '1900-01-01' END AS is_cancelled,
       CASE WHEN CAST(ended_at AS DATE) <> DATE '1900-01-01' THEN ended_at END AS ended_at_clean,
       CASE WHEN CAST(cancelled_at AS DATE) <> DATE '1900-01-01' THEN cancelled_at END AS cancelled_at_clean
FROM cases
