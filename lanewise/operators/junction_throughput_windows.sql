-- Exact distinct vehicles per run, junction approach lane and 10 s window sliding by 5 s.
WITH j AS (
    SELECT DISTINCT run_id, vehicle_id, t, junction_edge FROM observations
    WHERE at_junction AND junction_edge IS NOT NULL AND junction_edge <> ''
),
w AS (SELECT *, unnest([floor(t / 5000) * 5000 - 5000, floor(t / 5000) * 5000]) AS ws FROM j)
SELECT run_id, make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws AS BIGINT) * 1000 + 10000000) AS window_end, junction_edge,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT vehicle_id) * 60.0 / 10 AS vehicles_per_min
FROM w GROUP BY run_id, ws, junction_edge
