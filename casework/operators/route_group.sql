-- Per case with home-team work: the first home-team process name if routed, else the complement.
SELECT f.case_id,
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
  LEFT JOIN complements cp ON cp.complement_id = c.complement_id
