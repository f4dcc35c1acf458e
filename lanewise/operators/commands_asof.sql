-- Command in force at each observation tick: latest earlier command, stale after 250 ms.
WITH ticks AS (SELECT DISTINCT run_id, vehicle_id, t FROM observations),
cmds AS (
    SELECT run_id, vehicle_id, t, desired_accel, desired_steer FROM commands
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY desired_accel, desired_steer) = 1
),
j AS (
    SELECT k.run_id, k.vehicle_id, k.t, c.t AS ct, c.desired_accel, c.desired_steer
    FROM ticks k ASOF LEFT JOIN cmds c ON k.run_id = c.run_id AND k.vehicle_id = c.vehicle_id AND k.t > c.t
)
SELECT run_id, vehicle_id, t, t - ct AS age_ms, (ct IS NULL OR t - ct > 250) AS stale,
       CASE WHEN ct IS NULL OR t - ct > 250 THEN -2.0 ELSE desired_accel END AS accel,
       CASE WHEN ct IS NULL OR t - ct > 250 THEN 0.0 ELSE desired_steer END AS steer
FROM j
