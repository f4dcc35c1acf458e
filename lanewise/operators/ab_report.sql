-- Controller A against B per arm.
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
arms AS (
    SELECT run_id, CASE WHEN starts_with(scenario_id, 'ctrl_a_') THEN 'A' WHEN starts_with(scenario_id, 'ctrl_b_') THEN 'B' END AS arm
    FROM runs WHERE starts_with(scenario_id, 'ctrl_a_') OR starts_with(scenario_id, 'ctrl_b_')
),
kept AS (SELECT d.*, a.arm FROM devs d JOIN arms a ON a.run_id = d.run_id WHERE d.speed > 0.1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY arm ORDER BY dev) AS rn, count(dev) OVER (PARTITION BY arm) AS nd FROM kept
),
agg AS (
    SELECT arm, count(*) AS n, avg(dev) AS dev_mean,
           min(dev) FILTER (WHERE dev IS NOT NULL AND rn >= ceil(0.5 * nd)) AS dev_p50,
           min(dev) FILTER (WHERE dev IS NOT NULL AND rn >= ceil(0.95 * nd)) AS dev_p95,
           CASE WHEN count(*) FILTER (WHERE speed_limit > 0) > 0 THEN
               (count(*) FILTER (WHERE speed_limit > 0 AND speed > speed_limit))::DOUBLE
               / count(*) FILTER (WHERE speed_limit > 0) END AS over_limit_share
    FROM ranked GROUP BY arm
),
o AS (SELECT run_id, t, vehicle_id, x, y, nullif(lane_id, '') AS lane_id FROM obs WHERE nullif(lane_id, '') IS NOT NULL),
nc AS (
    SELECT a.run_id FROM o a JOIN o b ON a.run_id = b.run_id AND a.t = b.t AND a.lane_id = b.lane_id AND a.vehicle_id < b.vehicle_id
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 5.0
)
SELECT r.arm, count(DISTINCT r.run_id) AS runs, coalesce(any_value(g.n), 0) AS n, any_value(g.dev_mean) AS dev_mean,
       any_value(g.dev_p50) AS dev_p50, any_value(g.dev_p95) AS dev_p95, any_value(g.over_limit_share) AS over_limit_share,
       (SELECT count(*) FROM nc JOIN arms x ON x.run_id = nc.run_id WHERE x.arm = r.arm) AS near_collisions
FROM arms r LEFT JOIN agg g ON g.arm = r.arm GROUP BY r.arm
