-- Distinct vehicles per run, junction approach lane and UTC minute.
SELECT run_id, make_timestamp((t // 60000) * 60000000) AS minute_start, junction_edge,
       count(DISTINCT vehicle_id) AS vehicles
FROM observations
WHERE at_junction AND junction_edge IS NOT NULL AND junction_edge <> ''
GROUP BY run_id, t // 60000, junction_edge
