-- Snapshots that no running reader, no later snapshot in use and no name's newest version needs.
WITH RECURSIVE needed(snapshot_id) AS (
    SELECT snapshot_id FROM (
        SELECT s.snapshot_id FROM snapshots AS s
        WHERE s.state = 'writing' OR (s.state = 'complete' AND s.started_at = (
            SELECT max(t.started_at) FROM snapshots AS t WHERE t.name = s.name AND t.state = 'complete'))
        UNION
        SELECT r.snapshot_id FROM snapshot_reads AS r
        WHERE r.event = 'start' AND r.read_id NOT IN (SELECT e.read_id FROM snapshot_reads AS e WHERE e.event = 'end')) AS first_needed
    UNION
    SELECT s.base_id FROM needed AS n JOIN snapshots AS s ON s.snapshot_id = n.snapshot_id WHERE s.base_id IS NOT NULL)
SELECT s.snapshot_id, s.name, s.path, s.bytes FROM snapshots AS s ANTI JOIN needed AS n ON n.snapshot_id = s.snapshot_id
