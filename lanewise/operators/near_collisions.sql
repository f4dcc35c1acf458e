-- Same run, tick and lane; distance strictly below 5 m; each unordered pair once.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
o AS (SELECT run_id, t, vehicle_id, x, y, nullif(lane_id, '') AS lane_id FROM obs WHERE nullif(lane_id, '') IS NOT NULL)
SELECT a.run_id, a.t, a.lane_id, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM o a JOIN o b ON a.run_id = b.run_id AND a.t = b.t AND a.lane_id = b.lane_id AND a.vehicle_id < b.vehicle_id
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 5.0
