-- Recorded runs per experiment type.
SELECT CASE WHEN scenario_id LIKE 'sweep\_%' ESCAPE '\' THEN 'hyperparameter_sweep'
            WHEN scenario_id LIKE 'density\_%' ESCAPE '\' THEN 'density_stress'
            WHEN scenario_id LIKE 'ctrl\_a\_%' ESCAPE '\' OR scenario_id LIKE 'ctrl\_b\_%' ESCAPE '\' THEN 'ab_comparison'
            WHEN scenario_id LIKE 'robust\_%' ESCAPE '\' THEN 'map_robustness'
            ELSE 'manual' END AS type,
       count(*) AS runs, count(DISTINCT scenario_id) AS scenarios
FROM runs GROUP BY 1
