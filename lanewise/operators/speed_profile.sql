-- Per run, point lane and 5-point corridor bin: average speed against average limit.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
parsed AS (
    SELECT run_id, speed,
           CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                THEN from_json(corridor_json, '[{"speed_limit":"DOUBLE","lane_id":"VARCHAR"}]') END AS pts
    FROM obs WHERE speed > 0.1
),
items AS (
    SELECT run_id, speed, unnest(pts) AS p, unnest(range(len(pts))) AS pos FROM parsed WHERE pts IS NOT NULL
)
SELECT run_id, p.lane_id AS lane_id, CAST(floor(pos / 5) * 5 AS INTEGER) AS bin,
       count(*) AS n, avg(speed) AS avg_speed, avg(p.speed_limit) AS avg_limit,
       CASE WHEN avg(p.speed_limit) <> 0 THEN avg(speed) / avg(p.speed_limit) END AS speed_ratio
FROM items GROUP BY run_id, p.lane_id, CAST(floor(pos / 5) * 5 AS INTEGER)
