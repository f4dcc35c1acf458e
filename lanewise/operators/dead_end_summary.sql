-- Per run: lost-corridor ticks, vehicles affected and last-known lanes affected.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
carried AS (
    SELECT run_id, vehicle_id, t, corridor_len = 0 AS lost,
           last_value(nullif(lane_id, '') IGNORE NULLS) OVER (
               PARTITION BY run_id, vehicle_id ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_lane_id
    FROM obs
)
SELECT run_id, count(*) FILTER (WHERE lost) AS total_incidents,
       count(DISTINCT vehicle_id) FILTER (WHERE lost) AS vehicles_affected,
       count(DISTINCT last_lane_id) FILTER (WHERE lost) AS edges_affected
FROM carried GROUP BY run_id
