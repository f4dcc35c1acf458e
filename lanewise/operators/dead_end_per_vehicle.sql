-- Lost-corridor ticks per run and vehicle.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
)
SELECT run_id, vehicle_id, count(*) AS incidents, min(t) AS first_t, max(t) AS last_t
FROM obs WHERE corridor_len = 0 GROUP BY run_id, vehicle_id
