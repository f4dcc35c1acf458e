-- Gaps between consecutive ticks per run and vehicle against the 50 ms tick.
WITH ticks AS (SELECT DISTINCT run_id, vehicle_id, t FROM observations),
g AS (
    SELECT run_id, vehicle_id, t, t - lag(t) OVER (PARTITION BY run_id, vehicle_id ORDER BY t) AS gap
    FROM ticks
)
SELECT run_id, vehicle_id, count(*) AS ticks, avg(gap) AS mean_gap_ms, max(gap) AS max_gap_ms,
       1000.0 / avg(gap) AS rate_hz,
       sum(CASE WHEN gap > 50 THEN gap // 50 - 1 ELSE 0 END) AS missed_ticks
FROM g GROUP BY run_id, vehicle_id HAVING count(*) >= 2
