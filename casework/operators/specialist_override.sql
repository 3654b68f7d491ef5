-- Cases asking for a transfer, with a regulator-process step, while the specialist is active in a regulator group.
WITH r AS (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster)),
s AS (SELECT min(analyst) AS analyst FROM r WHERE upper(trim(analyst, ' ')) = 'AURÉLIO QUARVELO' AND status = 'ACTIVE' AND contains(upper(route_group), 'NIP'))
SELECT c.case_id, s.analyst, 'Case directed to the regulator specialist at the request in its text.' AS note
FROM cases c, s
WHERE s.analyst IS NOT NULL
  AND (contains(lower(c.text), 'trans') OR contains(lower(c.text), 'redesignação'))
  AND EXISTS (SELECT 1 FROM activities a JOIN activity_types ty ON ty.type_id = a.type_id JOIN processes p ON p.process_id = ty.process_id
              WHERE a.case_id = c.case_id AND contains(upper(p.process), 'NIP'))
