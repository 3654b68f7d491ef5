-- National holidays of 1990 to 2099: fixed dates, and days counted from Easter Sunday.
SELECT make_date(y, m, d) FROM range(1990, 2100) t(y),
  (VALUES (1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (11, 20), (12, 25)) fixed(m, d)
UNION ALL
SELECT full_moon + CAST(7 - dayofweek(full_moon) + n AS INTEGER) FROM (
  SELECT make_date(y, 3, 21) + CAST(age - CASE WHEN age = 29 OR age = 28 AND y % 19 > 10 THEN 1 ELSE 0 END AS INTEGER) AS full_moon
  FROM (SELECT y, (15 + 19 * (y % 19) + y // 100 - y // 400 - (8 * (y // 100) + 13) // 25) % 30 AS age FROM range(1990, 2100) t(y))
), (VALUES (-48), (-47), (-2), (60)) movable(n)
