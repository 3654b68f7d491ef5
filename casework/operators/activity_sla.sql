-- Day-level status of every activity with a due and an end time.
SELECT case_id, type_id, started_at, due_at, ended_at,
       CASE WHEN CAST(ended_at AS DATE) = DATE '1900-01-01' THEN CASE WHEN due_at IS NULL THEN NULL WHEN DATE '2025-03-12' > CAST(due_at AS DATE) THEN 'OVERDUE' WHEN CAST(due_at AS DATE) = DATE '2025-03-12' THEN 'DUE_TODAY' WHEN CAST(due_at AS DATE) = DATE '2025-03-13' THEN 'DUE_TOMORROW' ELSE 'ON_TIME' END
            WHEN CAST(ended_at AS DATE) > CAST(due_at AS DATE) THEN 'LATE' ELSE 'ON_TIME' END AS activity_sla,
       CAST(DATE '2025-03-12' - CAST(due_at AS DATE) AS INTEGER) AS days_past_due
FROM activities
WHERE due_at IS NOT NULL AND ended_at IS NOT NULL
