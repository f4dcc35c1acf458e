-- p95 deviation of experiment runs against manual (baseline) runs.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
parsed AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                   THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE"}]') END AS pts
    FROM obs
),
kept AS (
    SELECT run_id, speed,
           list_min(list_transform(list_filter(pts, lambda p: p.x IS NOT NULL AND p.y IS NOT NULL),
                    lambda p: sqrt((x - p.x) * (x - p.x) + (y - p.y) * (y - p.y)))) AS dev
    FROM parsed
),
sides AS (
    SELECT 'b' AS side, k.dev FROM kept k WHERE k.speed > 0.1 AND k.run_id IN (SELECT run_id FROM runs WHERE scenario_id IS NULL)
    UNION ALL
    SELECT 'c' AS side, k.dev FROM kept k WHERE k.speed > 0.1 AND k.run_id IN (SELECT run_id FROM runs WHERE scenario_id IS NOT NULL)
),
ranked AS (
    SELECT side, dev, row_number() OVER (PARTITION BY side ORDER BY dev) AS rn,
           count(*) OVER (PARTITION BY side) AS n
    FROM sides WHERE dev IS NOT NULL AND dev = dev
),
p AS (
    SELECT round(min(dev) FILTER (WHERE side = 'b' AND rn >= ceil(0.95 * n)), 4) AS baseline_p95,
           round(min(dev) FILTER (WHERE side = 'c' AND rn >= ceil(0.95 * n)), 4) AS candidate_p95
    FROM ranked
)
SELECT baseline_p95, candidate_p95,
       CASE WHEN baseline_p95 <> 0 THEN round((candidate_p95 - baseline_p95) / baseline_p95 * 100, 2) END AS change_pct,
       coalesce(CASE WHEN baseline_p95 <> 0 THEN round((candidate_p95 - baseline_p95) / baseline_p95 * 100, 2) END > 10, false) AS regressed
FROM p
