-- Words that recent complaints of a process use more often than earlier ones.
WITH c AS (
  SELECT case_id, process_id, CAST(started_at AS DATE) >= DATE '2025-02-12' AS recent,
         lower(regexp_replace(regexp_replace(coalesce(text, ''), '<[^>]*>', ' ', 'g'), '[^A-Za-zÀ-ÖØ-öø-ÿ0-9\s]', ' ', 'g')) AS words
  FROM cases WHERE CAST(started_at AS DATE) <> DATE '1900-01-01'
),
w AS (
  SELECT DISTINCT case_id, process_id, recent, word FROM (
    SELECT case_id, process_id, recent, unnest(regexp_split_to_array(words, '\s+')) AS word FROM c)
  WHERE word <> '' AND NOT regexp_matches(word, '[0-9]')
),
t AS (SELECT process_id, CAST(count(*) FILTER (WHERE recent) AS DOUBLE) AS n, CAST(count(*) FILTER (WHERE NOT recent) AS DOUBLE) AS m
      FROM c GROUP BY process_id),
f AS (SELECT process_id, word, count(*) FILTER (WHERE recent) AS a, count(*) FILTER (WHERE NOT recent) AS b FROM w GROUP BY process_id, word),
s AS (
  SELECT process_id, word, a, b,
         round((a / n - b / m) / sqrt((a + b) / (n + m) * (1 - (a + b) / (n + m)) * (1 / n + 1 / m)), 6) AS score
  FROM f JOIN t USING (process_id) WHERE n > 0 AND m > 0 AND a + b < n + m
)
SELECT process_id, CAST(r AS INTEGER) AS rank, word, a AS recent_cases, b AS earlier_cases, score FROM (
  SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY score DESC, word) AS r FROM s WHERE score > 0
) WHERE r <= 20
