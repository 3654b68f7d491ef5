-- State and city per case from form fields, by the first location rule matching the folded process name.
WITH rules(rule_no, pattern) AS (VALUES (0, '%NIP%NAO ASSISTENCIAL%'), (1, '%OUVIDORIA%'), (2, '%REDES SOCIAIS%'),
                                        (3, '%NIP%ASSISTENCIAL%'), (4, '%ENTIDADES DE CLASSE%')),
fields(rule_no, process_id, state_field, city_field) AS (VALUES (0, 2202, 431, 432), (1, 1101, 411, 412), (1, 1102, 411, 412),
       (1, 1103, 411, 412), (2, 4402, 451, 452), (3, 2201, 421, 422), (4, 3301, 441, 442), (4, 3302, 441, 442)),
c AS (
  SELECT c.case_id, (SELECT min(rule_no) FROM rules x WHERE translate(upper(trim(p.process, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC') LIKE x.pattern) AS rule_no
  FROM cases c LEFT JOIN processes p ON p.process_id = c.process_id
),
v AS (
  SELECT f.case_id, fl.rule_no,
         max(CASE WHEN f.field_id = fl.state_field THEN trim(f.value, ' ') END) AS st,
         max(CASE WHEN f.field_id = fl.city_field THEN trim(f.value, ' ') END) AS ci
  FROM form_values f JOIN fields fl ON fl.process_id = f.process_id AND f.field_id IN (fl.state_field, fl.city_field)
  WHERE f.value IS NOT NULL AND f.case_id IN (SELECT case_id FROM activities WHERE description = 'ABERTURA')
  GROUP BY f.case_id, fl.rule_no
)
SELECT c.case_id, CASE WHEN c.rule_no IS NULL THEN 'NOT SPECIFIED' ELSE v.st END AS state,
       CASE WHEN c.rule_no IS NULL THEN 'NOT SPECIFIED' ELSE v.ci END AS city
FROM c LEFT JOIN v ON v.case_id = c.case_id AND v.rule_no = c.rule_no
