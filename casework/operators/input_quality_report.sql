-- Rows, NULLs, sentinel times, repeated rows and the declared type per input column.
SELECT 'cases' AS table_name, 'case_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE case_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'case_id') = 'BIGINT' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'process_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE process_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'process_id') = 'INTEGER' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'complement_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complement_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'complement_id') = 'INTEGER' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'customer_key' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customer_key IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'customer_key') = 'VARCHAR' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'customer_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customer_name IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'customer_name') = 'VARCHAR' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'text' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE text IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'text') = 'VARCHAR' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'started_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE started_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(started_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'started_at') = 'TIMESTAMP' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'deadline_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE deadline_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(deadline_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'deadline_at') = 'TIMESTAMP' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'ended_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ended_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(ended_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'ended_at') = 'TIMESTAMP' AS schema_ok
FROM cases
UNION ALL
SELECT 'cases' AS table_name, 'cancelled_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE cancelled_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(cancelled_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cases)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'cases' AND column_name = 'cancelled_at') = 'TIMESTAMP' AS schema_ok
FROM cases
UNION ALL
SELECT 'activities' AS table_name, 'case_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE case_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'case_id') = 'BIGINT' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'type_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'type_id') = 'INTEGER' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'agent_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE agent_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'agent_id') = 'BIGINT' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE description IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'description') = 'VARCHAR' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'started_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE started_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(started_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'started_at') = 'TIMESTAMP' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'due_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE due_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(due_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'due_at') = 'TIMESTAMP' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'ended_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ended_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(ended_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'ended_at') = 'TIMESTAMP' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'closing_note' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE closing_note IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'closing_note') = 'VARCHAR' AS schema_ok
FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'updated_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE updated_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', updated_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activities' AND column_name = 'updated_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM activities
UNION ALL
SELECT 'activity_types' AS table_name, 'type_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE type_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_types)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activity_types' AND column_name = 'type_id') = 'INTEGER' AS schema_ok
FROM activity_types
UNION ALL
SELECT 'activity_types' AS table_name, 'process_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE process_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_types)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activity_types' AND column_name = 'process_id') = 'INTEGER' AS schema_ok
FROM activity_types
UNION ALL
SELECT 'activity_types' AS table_name, 'team_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE team_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_types)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'activity_types' AND column_name = 'team_id') = 'INTEGER' AS schema_ok
FROM activity_types
UNION ALL
SELECT 'teams' AS table_name, 'team_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE team_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM teams)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'teams' AND column_name = 'team_id') = 'INTEGER' AS schema_ok
FROM teams
UNION ALL
SELECT 'teams' AS table_name, 'team' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE team IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM teams)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'teams' AND column_name = 'team') = 'VARCHAR' AS schema_ok
FROM teams
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE agent_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agents)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'agents' AND column_name = 'agent_id') = 'BIGINT' AS schema_ok
FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'agent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE agent IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agents)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'agents' AND column_name = 'agent') = 'VARCHAR' AS schema_ok
FROM agents
UNION ALL
SELECT 'processes' AS table_name, 'process_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE process_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM processes)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'processes' AND column_name = 'process_id') = 'INTEGER' AS schema_ok
FROM processes
UNION ALL
SELECT 'processes' AS table_name, 'process' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE process IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM processes)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'processes' AND column_name = 'process') = 'VARCHAR' AS schema_ok
FROM processes
UNION ALL
SELECT 'complements' AS table_name, 'complement_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complement_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complements)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'complements' AND column_name = 'complement_id') = 'INTEGER' AS schema_ok
FROM complements
UNION ALL
SELECT 'complements' AS table_name, 'complement' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE complement IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complements)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'complements' AND column_name = 'complement') = 'VARCHAR' AS schema_ok
FROM complements
UNION ALL
SELECT 'roster' AS table_name, 'route_group' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE route_group IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'roster' AND column_name = 'route_group') = 'VARCHAR' AS schema_ok
FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'analyst' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE analyst IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'roster' AND column_name = 'analyst') = 'VARCHAR' AS schema_ok
FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'status' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE status IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'roster' AND column_name = 'status') = 'VARCHAR' AS schema_ok
FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'loaded_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE loaded_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'roster' AND column_name = 'loaded_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM roster
UNION ALL
SELECT 'form_values' AS table_name, 'case_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE case_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM form_values)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'form_values' AND column_name = 'case_id') = 'BIGINT' AS schema_ok
FROM form_values
UNION ALL
SELECT 'form_values' AS table_name, 'process_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE process_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM form_values)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'form_values' AND column_name = 'process_id') = 'INTEGER' AS schema_ok
FROM form_values
UNION ALL
SELECT 'form_values' AS table_name, 'field_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE field_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM form_values)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'form_values' AND column_name = 'field_id') = 'INTEGER' AS schema_ok
FROM form_values
UNION ALL
SELECT 'form_values' AS table_name, 'value' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM form_values)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'form_values' AND column_name = 'value') = 'VARCHAR' AS schema_ok
FROM form_values
UNION ALL
SELECT 'customers' AS table_name, 'customer_key' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customer_key IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_key') = 'VARCHAR' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE name IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'name') = 'VARCHAR' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'plan_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE plan_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'plan_id') = 'INTEGER' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'plan' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE plan IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'plan') = 'VARCHAR' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'kinship' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE kinship IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'kinship') = 'VARCHAR' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'member_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE member_type IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'member_type') = 'VARCHAR' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'joined_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE joined_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(joined_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'joined_at') = 'TIMESTAMP' AS schema_ok
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'left_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE left_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(left_at AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'left_at') = 'TIMESTAMP' AS schema_ok
FROM customers
UNION ALL
SELECT 'contacts' AS table_name, 'customer_key' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE customer_key IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'contacts' AND column_name = 'customer_key') = 'VARCHAR' AS schema_ok
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'request_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE request_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'contacts' AND column_name = 'request_id') = 'BIGINT' AS schema_ok
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'reason' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'contacts' AND column_name = 'reason') = 'VARCHAR' AS schema_ok
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'closed_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE closed_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', closed_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'contacts' AND column_name = 'closed_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'sla_exit_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE sla_exit_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', sla_exit_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'contacts' AND column_name = 'sla_exit_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM contacts
UNION ALL
SELECT 'ledger' AS table_name, 'case_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE case_id IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'case_id') = 'BIGINT' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'analyst' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE analyst IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'analyst') = 'VARCHAR' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'route_group' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE route_group IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'route_group') = 'VARCHAR' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'phase' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE phase IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'phase') = 'VARCHAR' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'origin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE origin IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'origin') = 'VARCHAR' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'assigned_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE assigned_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', assigned_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'assigned_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'updated_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE updated_at IS NULL) AS n_null,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', updated_at) AS DATE) = DATE '1900-01-01') AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'updated_at') = 'TIMESTAMP WITH TIME ZONE' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'reason' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'reason') = 'VARCHAR' AS schema_ok
FROM ledger
UNION ALL
SELECT 'ledger' AS table_name, 'risk' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE risk IS NULL) AS n_null,
       CAST(NULL AS BIGINT) AS n_sentinel, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n_repeated,
       (SELECT data_type FROM information_schema.columns WHERE table_name = 'ledger' AND column_name = 'risk') = 'VARCHAR' AS schema_ok
FROM ledger
