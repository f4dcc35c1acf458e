-- Junction throughput per minute by fleet size of the density arms.
WITH tm AS (
    SELECT run_id, t // 60000 AS minute, junction_edge, count(DISTINCT vehicle_id) AS vehicles
    FROM observations WHERE at_junction AND junction_edge IS NOT NULL AND junction_edge <> ''
    GROUP BY 1, 2, 3
)
SELECT r.vehicle_count, count(DISTINCT tm.run_id) AS runs, count(*) AS junction_minutes,
       avg(tm.vehicles) AS avg_vehicles, max(tm.vehicles) AS max_vehicles
FROM tm JOIN runs r ON r.run_id = tm.run_id
WHERE regexp_full_match(r.scenario_id, 'density_[0-9]+v')
GROUP BY r.vehicle_count
