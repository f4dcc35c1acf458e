-- Snapshot ticks farther from every road centre line than the road's half width.
WITH s AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, x) = 1
),
roads AS (
    SELECT map_id, r.id AS road_id, r.kind AS kind, r."start".x AS sx, r."start".y AS sy, r."end".x AS ex, r."end".y AS ey,
           r.center.x AS cx, r.center.y AS cy, r.radius AS radius, r.startAngle AS sa, r.endAngle - r.startAngle AS raw,
           coalesce(r.clockwise, false) AS cw, (r.lanes."left" + r.lanes."right") * r.lanes.laneWidth / 2 AS hw
    FROM (SELECT map_id, unnest(roads) AS r FROM road_maps)
),
roads2 AS (
    SELECT *, CASE WHEN cw THEN
                  CASE WHEN (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) < -2 * pi()
                       THEN (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) + 2 * pi()
                       ELSE (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) END
              ELSE
                  CASE WHEN (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) > 2 * pi()
                       THEN (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) - 2 * pi()
                       ELSE (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) END
              END AS span
    FROM roads
),
p AS (
    SELECT s.run_id, s.vehicle_id, s.t, s.x, s.y, r.* FROM s JOIN runs ru ON ru.run_id = s.run_id JOIN roads2 r ON r.map_id = ru.map_id
),
u AS (
    SELECT *, CASE WHEN (ex - sx) * (ex - sx) + (ey - sy) * (ey - sy) > 0
                   THEN least(greatest(((x - sx) * (ex - sx) + (y - sy) * (ey - sy)) / ((ex - sx) * (ex - sx) + (ey - sy) * (ey - sy)), 0.0), 1.0)
                   ELSE 0.0 END AS uu,
           atan2(y - cy, x - cx) AS a
    FROM p
),
d AS (
    SELECT run_id, vehicle_id, t, road_id,
           CASE WHEN kind = 'line' THEN sqrt((x - (sx + uu * (ex - sx))) * (x - (sx + uu * (ex - sx))) + (y - (sy + uu * (ey - sy))) * (y - (sy + uu * (ey - sy))))
                WHEN kind = 'arc' AND radius > 0 THEN
                    CASE WHEN (CASE WHEN span >= 0 THEN (a - sa) - 2 * pi() * floor((a - sa) / (2 * pi()))
                                    ELSE (sa - a) - 2 * pi() * floor((sa - a) / (2 * pi())) END) <= abs(span)
                         THEN abs(sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) - radius)
                         ELSE least(sqrt((x - (cx + radius * cos(sa))) * (x - (cx + radius * cos(sa))) + (y - (cy + radius * sin(sa))) * (y - (cy + radius * sin(sa)))),
                                    sqrt((x - (cx + radius * cos(sa + span))) * (x - (cx + radius * cos(sa + span))) + (y - (cy + radius * sin(sa + span))) * (y - (cy + radius * sin(sa + span))))) END
           END - hw AS excess
    FROM u
),
best AS (
    SELECT * FROM d WHERE excess IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY excess, road_id) = 1
)
SELECT run_id, vehicle_id, t, road_id AS nearest_road, excess FROM best WHERE excess > 0
