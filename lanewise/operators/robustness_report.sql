-- Corridor loss per robustness arm.
WITH rob AS (
    SELECT run_id, scenario_id, TRY_CAST(extra_env['START_JITTER_M'] AS DOUBLE) AS jitter_m
    FROM runs WHERE starts_with(scenario_id, 'robust_')
),
ticks AS (SELECT run_id, vehicle_id, t, min(corridor_len) AS corridor_len FROM observations GROUP BY 1, 2, 3),
pv AS (
    SELECT run_id, vehicle_id, count(*) AS ticks, count(*) FILTER (WHERE corridor_len = 0) AS lost
    FROM ticks WHERE run_id IN (SELECT run_id FROM rob) GROUP BY 1, 2
),
pr AS (
    SELECT run_id, sum(ticks) AS ticks, sum(lost) AS lost, count(*) AS vehicles, count(*) FILTER (WHERE lost > 0) AS vehicles_lost
    FROM pv GROUP BY 1
)
SELECT rob.scenario_id, arg_min(rob.jitter_m, rob.run_id) AS jitter_m, count(*) AS runs,
       coalesce(sum(pr.ticks), 0) AS ticks,
       CASE WHEN sum(pr.ticks) > 0 THEN sum(pr.lost)::DOUBLE / sum(pr.ticks) END AS lost_share,
       CASE WHEN sum(pr.vehicles) > 0 THEN sum(pr.vehicles_lost)::DOUBLE / sum(pr.vehicles) END AS vehicles_lost_share
FROM rob LEFT JOIN pr ON pr.run_id = rob.run_id GROUP BY rob.scenario_id
