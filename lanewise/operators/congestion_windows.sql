-- Congestion per run, lane and 10 s window sliding by 5 s.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
k AS (
    SELECT run_id, t, nullif(lane_id, '') AS lane_id, nullif(speed_limit, 0) AS speed_limit, speed FROM obs
),
w AS (
    SELECT run_id, lane_id, speed, speed_limit,
           unnest([floor(t / 5000) * 5000 - 5000, floor(t / 5000) * 5000]) AS ws
    FROM k WHERE lane_id IS NOT NULL AND speed_limit > 0
)
SELECT run_id, make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws AS BIGINT) * 1000 + 10000000) AS window_end, lane_id,
       count(*) AS n, avg(speed) AS avg_speed, avg(speed_limit) AS avg_limit,
       1 - avg(speed) / avg(speed_limit) AS congestion_score
FROM w GROUP BY run_id, ws, lane_id
