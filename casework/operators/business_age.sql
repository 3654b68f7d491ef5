-- Business days from each case's start date up to (not including) 2025-03-12.
WITH hol(h) AS ({national_holidays}),
biz AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-03-11', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT h FROM hol)
)
SELECT c.case_id, CAST(count(b.d) AS INTEGER) AS business_age, count(b.d) > 5 AS backlog
FROM cases c LEFT JOIN biz b ON b.d >= CAST(c.started_at AS DATE)
GROUP BY c.case_id
