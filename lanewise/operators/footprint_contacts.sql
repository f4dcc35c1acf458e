-- Another vehicle's centre inside a vehicle's oriented footprint rectangle, same run and tick.
WITH s AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, x) = 1
),
p AS (
    SELECT a.run_id, a.t, a.vehicle_id, b.vehicle_id AS other_id, a.length AS l, a.width AS w,
           (b.x - a.x) * cos(a.heading) + (b.y - a.y) * sin(a.heading) AS along,
           -(b.x - a.x) * sin(a.heading) + (b.y - a.y) * cos(a.heading) AS across
    FROM s a JOIN s b ON a.run_id = b.run_id AND a.t = b.t AND a.vehicle_id <> b.vehicle_id
    WHERE a.length > 0 AND a.width > 0
)
SELECT run_id, t, vehicle_id, other_id, along, across FROM p
WHERE abs(along) <= l / 2 AND abs(across) <= w / 2
