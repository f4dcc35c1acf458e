-- Junction approach lanes: speed ten ticks before against ten ticks after.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
nb AS (
    SELECT *, lag(speed, 10) OVER w AS approach_speed, lead(speed, 10) OVER w AS exit_speed
    FROM obs WINDOW w AS (PARTITION BY run_id, vehicle_id ORDER BY t)
)
SELECT run_id, junction_edge, count(*) AS crossing_count,
       avg(approach_speed - exit_speed) AS avg_slowdown,
       avg(speed) AS avg_speed_at_junction,
       avg(approach_speed) AS avg_approach_speed,
       avg(exit_speed) AS avg_exit_speed
FROM nb
WHERE at_junction AND junction_edge IS NOT NULL AND junction_edge <> ''
  AND approach_speed IS NOT NULL AND exit_speed IS NOT NULL
GROUP BY run_id, junction_edge
