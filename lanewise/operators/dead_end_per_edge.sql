-- Lost-corridor ticks per run and last known lane.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
carried AS (
    SELECT run_id, vehicle_id, t, corridor_len,
           last_value(nullif(lane_id, '') IGNORE NULLS) OVER (
               PARTITION BY run_id, vehicle_id ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_lane_id
    FROM obs
)
SELECT run_id, last_lane_id, count(*) AS incidents, count(DISTINCT vehicle_id) AS vehicles
FROM carried WHERE corridor_len = 0 AND last_lane_id IS NOT NULL
GROUP BY run_id, last_lane_id
