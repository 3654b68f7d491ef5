-- Plain deal of open routed cases over active analysts by name, per exact group.
WITH rg AS (SELECT f.case_id,
         CASE WHEN f.process IN (SELECT process FROM processes WHERE process_id < 6000) THEN f.process ELSE cp.complement END AS route_group
  FROM (
    SELECT a.case_id, CASE WHEN bool_or(p.process IS NULL) THEN NULL ELSE min(p.process) END AS process
    FROM activities a
    JOIN activity_types ty ON ty.type_id = a.type_id
    JOIN teams t ON t.team_id = ty.team_id
    LEFT JOIN processes p ON p.process_id = ty.process_id
    WHERE t.team = 'NÚCLEO NACIONAL DE CASOS'
    GROUP BY a.case_id
  ) f
  LEFT JOIN cases c ON c.case_id = f.case_id
  LEFT JOIN complements cp ON cp.complement_id = c.complement_id),
cands AS (
  SELECT rg.case_id, rg.route_group, row_number() OVER (PARTITION BY rg.route_group ORDER BY rg.case_id) AS k
  FROM rg JOIN cases c ON c.case_id = rg.case_id
  WHERE rg.route_group IS NOT NULL AND CASE WHEN CAST(c.ended_at AS DATE) = DATE '1900-01-01' AND CAST(c.cancelled_at AS DATE) = DATE '1900-01-01' THEN TRUE WHEN (c.ended_at IS NOT NULL AND CAST(c.ended_at AS DATE) <> DATE '1900-01-01') OR (c.cancelled_at IS NOT NULL AND CAST(c.cancelled_at AS DATE) <> DATE '1900-01-01') THEN FALSE ELSE NULL END
),
names AS (SELECT DISTINCT route_group, analyst FROM (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)) r WHERE status = 'ACTIVE' AND analyst IS NOT NULL AND route_group IS NOT NULL),
an AS (SELECT route_group, analyst, row_number() OVER (PARTITION BY route_group ORDER BY analyst) AS pos,
              count(*) OVER (PARTITION BY route_group) AS n FROM names)
SELECT c.case_id, c.route_group, an.analyst
FROM cands c
LEFT JOIN (SELECT DISTINCT route_group, n FROM an) sz ON sz.route_group = c.route_group
LEFT JOIN an ON an.route_group = c.route_group AND an.pos = ((c.k - 1) % sz.n) + 1
