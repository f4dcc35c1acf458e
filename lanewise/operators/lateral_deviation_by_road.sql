-- Deviation distribution per run and road: nearest-rank percentiles over moving ticks.
WITH ranked_copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) AS copy_no
    FROM observations
),
obs AS (SELECT * EXCLUDE (copy_no) FROM ranked_copies WHERE copy_no = 1),
parsed AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                   THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE"}]') END AS pts
    FROM obs
),
kept AS (
    SELECT run_id, nullif(road_id, '') AS road_id,
           list_min(list_transform(list_filter(pts, lambda p: p.x IS NOT NULL AND p.y IS NOT NULL),
                    lambda p: sqrt((x - p.x) * (x - p.x) + (y - p.y) * (y - p.y)))) AS dev,
           speed, corridor_len
    FROM parsed
),
moving AS (SELECT * FROM kept WHERE speed > 0.1 AND corridor_len > 0 AND dev IS NOT NULL),
ranked AS (
    SELECT run_id, road_id, dev,
           row_number() OVER (PARTITION BY run_id, road_id ORDER BY dev) AS rn,
           count(*) OVER (PARTITION BY run_id, road_id) AS n
    FROM moving
)
SELECT run_id, road_id, any_value(n) AS n,
       min(dev) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(dev) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95,
       min(dev) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
       avg(dev) AS mean_dev, max(dev) AS max_dev
FROM ranked GROUP BY run_id, road_id
