-- One row per road of every map, with the effective speed limit.
WITH roads AS (
    SELECT map_id, ord, r.id AS road_id, r.kind AS kind, r.lanes."left" AS left_lanes, r.lanes."right" AS right_lanes,
           r.lanes.laneWidth AS lane_width, r."start".x AS start_x, r."start".y AS start_y, r."end".x AS end_x,
           r."end".y AS end_y, r.center.x AS center_x, r.center.y AS center_y, r.radius AS radius,
           r.startAngle AS start_angle, r.endAngle AS end_angle, r.clockwise AS clockwise,
           coalesce(r.speedLimit, CASE r.kind WHEN 'line' THEN 20.0 / 3.6 WHEN 'arc' THEN 10.0 / 3.6 END) AS speed_limit
    FROM (SELECT map_id, unnest(roads) AS r, unnest(range(len(roads))) AS ord FROM road_maps)
)
SELECT map_id, CAST(ord AS INTEGER) AS ord, road_id, kind, left_lanes, right_lanes, lane_width, start_x, start_y,
       end_x, end_y, center_x, center_y, radius, start_angle, end_angle, clockwise, speed_limit
FROM roads
