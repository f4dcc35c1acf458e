-- Resolved lane at each fork: committed choice when it is a successor, else the least successor.
WITH roads AS (
    SELECT map_id, ord, r.id AS road_id, r.kind AS kind, r.lanes."left" AS left_lanes, r.lanes."right" AS right_lanes,
           r.lanes.laneWidth AS lane_width, r."start".x AS start_x, r."start".y AS start_y, r."end".x AS end_x,
           r."end".y AS end_y, r.center.x AS center_x, r.center.y AS center_y, r.radius AS radius,
           r.startAngle AS start_angle, r.endAngle AS end_angle, r.clockwise AS clockwise,
           coalesce(r.speedLimit, CASE r.kind WHEN 'line' THEN 20.0 / 3.6 WHEN 'arc' THEN 10.0 / 3.6 END) AS speed_limit
    FROM (SELECT map_id, unnest(roads) AS r, unnest(range(len(roads))) AS ord FROM road_maps)
),
sides AS (
    SELECT *, unnest(['right', 'left']) AS side FROM roads WHERE NOT (kind = 'arc' AND NOT (radius > 0))
),
spans AS (
    SELECT *, coalesce(clockwise, false) AS cw, end_angle - start_angle AS raw
    FROM sides WHERE CASE WHEN side = 'right' THEN right_lanes ELSE left_lanes END > 0
),
spans2 AS (
    SELECT *, CASE WHEN cw THEN
                  CASE WHEN (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) < -2 * pi()
                       THEN (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) + 2 * pi()
                       ELSE (CASE WHEN raw > 0 THEN raw - 2 * pi() ELSE raw END) END
              ELSE
                  CASE WHEN (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) > 2 * pi()
                       THEN (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) - 2 * pi()
                       ELSE (CASE WHEN raw < 0 THEN raw + 2 * pi() ELSE raw END) END
              END AS span,
           CASE WHEN coalesce(clockwise, false) THEN -1.0 ELSE 1.0 END AS sgn,
           lane_width / 2 AS half,
           atan2(end_y - start_y, end_x - start_x) AS h_road
    FROM spans
),
ends AS (
    SELECT *, unnest([0.0, 1.0]) AS f FROM spans2
),
posed AS (
    SELECT *, CASE WHEN side = 'right' THEN f ELSE 1.0 - f END AS u,
           CASE WHEN side = 'right' THEN h_road ELSE ((h_road + pi()) - 2 * pi() * ceil(((h_road + pi()) - pi()) / (2 * pi()))) END AS h_line,
           CASE WHEN side = 'right' THEN radius + sgn * half ELSE radius - sgn * half END AS lane_r
    FROM ends
),
posed2 AS (
    SELECT *, start_angle + span * u AS theta FROM posed
),
poses AS (
    SELECT map_id, road_id || ':' || side AS lane_id, road_id, side, kind, f, speed_limit,
           CASE WHEN kind = 'line' THEN sqrt((end_x - start_x) * (end_x - start_x) + (end_y - start_y) * (end_y - start_y))
                WHEN kind = 'arc' THEN radius * abs(span) END AS length_m,
           CASE WHEN kind = 'line' THEN start_x + (end_x - start_x) * u + sin(h_line) * half
                ELSE center_x + lane_r * cos(theta) END AS px,
           CASE WHEN kind = 'line' THEN start_y + (end_y - start_y) * u - cos(h_line) * half
                ELSE center_y + lane_r * sin(theta) END AS py,
           CASE WHEN kind = 'line' THEN h_line
                ELSE CASE WHEN side = 'right' THEN ((theta + sgn * (pi() / 2)) - 2 * pi() * ceil(((theta + sgn * (pi() / 2)) - pi()) / (2 * pi()))) ELSE ((theta + sgn * (pi() / 2) + pi()) - 2 * pi() * ceil(((theta + sgn * (pi() / 2) + pi()) - pi()) / (2 * pi()))) END END AS ph
    FROM posed2
),
edges AS (
    SELECT s.map_id, s.lane_id, s.road_id, s.side, s.kind, s.length_m, s.speed_limit,
           s.px AS start_x, s.py AS start_y, s.ph AS start_heading, e.px AS end_x, e.py AS end_y, e.ph AS end_heading
    FROM poses s JOIN poses e ON s.map_id = e.map_id AND s.lane_id = e.lane_id AND s.f = 0.0 AND e.f = 1.0
),
conn AS (
    SELECT DISTINCT map_id, c."from" AS src, unnest(c."to") AS dst
    FROM (SELECT map_id, unnest(connections) AS c FROM road_maps)
),
geo AS (
    SELECT a.map_id, a.lane_id AS src, b.lane_id AS dst
    FROM edges a JOIN edges b ON a.map_id = b.map_id AND a.lane_id <> b.lane_id
    WHERE sqrt((a.end_x - b.start_x) * (a.end_x - b.start_x) + (a.end_y - b.start_y) * (a.end_y - b.start_y)) <= 1.0
      AND abs(((a.end_heading - b.start_heading) - 2 * pi() * ceil(((a.end_heading - b.start_heading) - pi()) / (2 * pi())))) <= 0.5235987755982988
),
links AS (
    SELECT map_id, src, dst, 'geometric' AS kind FROM geo
    UNION ALL
    SELECT c.map_id, c.src, c.dst, 'explicit' FROM conn c
    WHERE EXISTS (SELECT 1 FROM edges e WHERE e.map_id = c.map_id AND e.lane_id = c.src)
      AND EXISTS (SELECT 1 FROM edges e WHERE e.map_id = c.map_id AND e.lane_id = c.dst)
      AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.map_id = c.map_id AND g.src = c.src AND g.dst = c.dst)
),
degrees AS (
    SELECT e.map_id, e.lane_id, e.road_id, e.side,
           (SELECT count(*) FROM links l WHERE l.map_id = e.map_id AND l.src = e.lane_id) AS out_degree,
           (SELECT count(*) FROM links l WHERE l.map_id = e.map_id AND l.dst = e.lane_id) AS in_degree
    FROM edges e
),
c AS (
    SELECT run_id, vehicle_id, t, junction_choice.at_edge AS at_edge, junction_choice.choice AS choice FROM commands
    WHERE junction_choice IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY junction_choice.choice NULLS LAST, junction_choice.at_edge) = 1
),
r AS (
    SELECT c.*, (SELECT count(*) FROM runs ru JOIN links l ON l.map_id = ru.map_id
                 WHERE ru.run_id = c.run_id AND l.src = c.at_edge AND l.dst = c.choice) > 0 AS is_succ,
           (SELECT min(l.dst) FROM runs ru JOIN links l ON l.map_id = ru.map_id
                 WHERE ru.run_id = c.run_id AND l.src = c.at_edge) AS first_successor
    FROM c
)
SELECT run_id, vehicle_id, t, at_edge, choice, CASE WHEN is_succ THEN choice ELSE first_successor END AS resolved,
       coalesce(choice = CASE WHEN is_succ THEN choice ELSE first_successor END, false) AS followed
FROM r
