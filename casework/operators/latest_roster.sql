-- Rows of the newest whole roster load.
SELECT route_group, analyst, status, loaded_at FROM (SELECT * FROM roster WHERE loaded_at = (SELECT max(loaded_at) FROM roster))
