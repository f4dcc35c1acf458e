-- Runs with parsed start, observed extent and the latest-run flag.
WITH ticks AS (SELECT DISTINCT run_id, vehicle_id, t FROM observations),
ext AS (
    SELECT run_id, count(*) AS observations, count(DISTINCT vehicle_id) AS vehicles, min(t) AS first_t, max(t) AS last_t
    FROM ticks GROUP BY run_id
),
r AS (SELECT run_id, CAST(try_cast(started AS TIMESTAMPTZ) AS TIMESTAMP) AS started_at, map_id, scenario_id FROM runs),
latest AS (SELECT run_id FROM r WHERE started_at IS NOT NULL ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT r.run_id, r.started_at, r.map_id, r.scenario_id, coalesce(e.observations, 0) AS observations,
       coalesce(e.vehicles, 0) AS vehicles, e.first_t, e.last_t,
       r.run_id IN (SELECT run_id FROM latest) AS is_latest
FROM r LEFT JOIN ext e ON e.run_id = r.run_id
