-- Fifth business day from each activity start date, and the literal calendar-shift variant.
WITH hol(h) AS ({national_holidays}),
dates AS (SELECT DISTINCT CAST(started_at AS DATE) AS sd FROM activities WHERE started_at IS NOT NULL),
days AS (SELECT sd, CAST(sd + CAST(i AS INTEGER) AS DATE) AS d FROM dates, range(0, 32) t(i)),
biz AS (
  SELECT sd, d, row_number() OVER (PARTITION BY sd ORDER BY d) AS n FROM days
  WHERE dayofweek(d) NOT IN (0, 6) AND d NOT IN (SELECT h FROM hol)
)
SELECT sd AS start_date, d AS deadline,
       CASE dayofweek(sd + 4) WHEN 6 THEN CAST(sd + 5 AS DATE) WHEN 0 THEN CAST(sd + 6 AS DATE) ELSE CAST(sd + 4 AS DATE) END
         AS deadline_calendar_shift
FROM biz WHERE n = 5
