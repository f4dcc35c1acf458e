-- All planned experiment arms, and the fullest recording of each as a share of its planned ticks.
WITH arms AS (
    SELECT format('sweep_k{:.1f}_h{}', k / 2.0, h) AS scenario_id, 'hyperparameter_sweep' AS type, k / 2.0 AS k_lateral, h AS prebrake_horizon,
           1 AS vehicle_count, 90 AS duration_sec
    FROM range(2, 9) AS a(k), range(10, 31, 5) AS b(h)
    UNION ALL SELECT format('density_{}v', n), 'density_stress', 2.5, 20, n, 120 FROM range(5, 21, 5) AS a(n)
    UNION ALL SELECT format('ctrl_a_{:03d}', i), 'ab_comparison', 2.5, 20, 1, 60 FROM range(500) AS a(i)
    UNION ALL SELECT format('ctrl_b_{:03d}', i), 'ab_comparison', 3.5, 15, 1, 60 FROM range(500) AS a(i)
    UNION ALL SELECT format('robust_{:03d}', i), 'map_robustness', 2.5, 20, 1, 60 FROM range(20) AS a(i)
),
t AS (SELECT run_id, count(*) AS ticks FROM (SELECT DISTINCT run_id, vehicle_id, t FROM observations) GROUP BY ALL),
r AS (SELECT scenario_id, count(*) AS runs, max(ticks) AS ticks FROM runs LEFT JOIN t USING (run_id) GROUP BY ALL)
SELECT scenario_id, type, CAST(k_lateral AS DOUBLE) AS k_lateral, CAST(0.3 AS DOUBLE) AS k_soft, prebrake_horizon, vehicle_count, duration_sec,
       coalesce(runs, 0) AS runs, coalesce(ticks / (vehicle_count * duration_sec * 20.0), 0) AS recorded_share
FROM arms LEFT JOIN r USING (scenario_id)
