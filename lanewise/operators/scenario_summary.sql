-- Per experiment arm: moving ticks, speed and deviation percentiles, ranked by p95.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
parsed AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                   THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE"}]') END AS pts
    FROM obs
),
devs AS (
    SELECT run_id, vehicle_id, t, speed, speed_limit, corridor_len,
           list_min(list_transform(list_filter(pts, lambda p: p.x IS NOT NULL AND p.y IS NOT NULL),
                    lambda p: sqrt((x - p.x) * (x - p.x) + (y - p.y) * (y - p.y)))) AS dev
    FROM parsed
),
kept AS (
    SELECT d.*, r.scenario_id FROM devs d JOIN runs r ON r.run_id = d.run_id
    WHERE r.scenario_id IS NOT NULL AND d.speed > 0.1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY dev) AS rn,
           count(dev) OVER (PARTITION BY scenario_id) AS nd
    FROM kept
),
agg AS (
    SELECT scenario_id, count(DISTINCT run_id) AS runs, count(*) AS n, avg(speed) AS avg_speed,
           min(dev) FILTER (WHERE dev IS NOT NULL AND rn >= ceil(0.5 * nd)) AS dev_p50,
           min(dev) FILTER (WHERE dev IS NOT NULL AND rn >= ceil(0.95 * nd)) AS dev_p95,
           min(dev) FILTER (WHERE dev IS NOT NULL AND rn >= ceil(0.99 * nd)) AS dev_p99,
           avg(dev) AS dev_mean
    FROM ranked GROUP BY scenario_id
)
SELECT *, CAST(row_number() OVER (ORDER BY dev_p95 ASC NULLS LAST, scenario_id) AS INTEGER) AS rank FROM agg
