-- Mean, sample std, interpolated median and p95 of four features over the training split.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
p AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                   THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE","heading":"DOUBLE","speed_limit":"DOUBLE"}]') END AS pts
    FROM obs
),
f AS (
    SELECT run_id, vehicle_id, t, x, y, heading, speed, corridor_len, at_junction,
           nullif(road_id, '') AS road_id, nullif(lane_id, '') AS lane_id,
           list_min(list_transform(list_filter(pts, lambda q: q.x IS NOT NULL AND q.y IS NOT NULL),
                    lambda q: sqrt((x - q.x) * (x - q.x) + (y - q.y) * (y - q.y)))) AS lateral_dev_t,
           CASE WHEN len(pts) > 0 THEN abs((heading - coalesce(pts[1].heading, 0.0))
                - 2 * pi() * ceil(((heading - coalesce(pts[1].heading, 0.0)) - pi()) / (2 * pi()))) END AS heading_error,
           CASE WHEN speed_limit > 0 THEN least(speed / speed_limit, 1.5) ELSE 0.0 END AS speed_ratio,
           list_min(list_transform(pts[1:20], lambda q: coalesce(q.speed_limit, 999.0))) AS upcoming_curv
    FROM p
),
nx AS (
    SELECT *, lead(lateral_dev_t) OVER w AS lateral_dev_t1, lead(t) OVER w AS next_t, lead(x) OVER w AS next_x,
           lead(y) OVER w AS next_y, lead(heading) OVER w AS next_heading, lead(speed) OVER w AS next_speed
    FROM f WINDOW w AS (PARTITION BY run_id, vehicle_id ORDER BY t)
),
features AS (
    SELECT run_id, vehicle_id, t, road_id, lane_id, lateral_dev_t, lateral_dev_t1, heading_error, speed_ratio,
           upcoming_curv, at_junction, CASE WHEN lateral_dev_t1 < lateral_dev_t THEN 1 ELSE 0 END AS label_good_cmd,
           next_t, next_x, next_y, next_heading, next_speed
    FROM nx
    WHERE speed > 0.1 AND corridor_len > 0 AND lateral_dev_t IS NOT NULL AND lateral_dev_t1 IS NOT NULL
),
startup AS (SELECT * FROM features WHERE speed_ratio >= 0.05),
counts AS (SELECT road_id, count(*) AS c FROM startup GROUP BY road_id),
fr AS (SELECT road_id, least(1.0, 3.0 * (SELECT min(c) FROM counts) / c) AS frac FROM counts),
balanced AS (
    SELECT s.* FROM startup s JOIN fr ON s.road_id IS NOT DISTINCT FROM fr.road_id
    WHERE CAST(('0x' || substr(md5(run_id || '|' || vehicle_id || '|' || t || '|42'), 1, 8)) AS BIGINT) / 4294967296.0 < fr.frac
),
split AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5(run_id || '|' || vehicle_id || '|' || t || '|split42'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.70 THEN 'train' WHEN CAST(('0x' || substr(md5(run_id || '|' || vehicle_id || '|' || t || '|split42'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.85 THEN 'val' ELSE 'test' END AS split
    FROM balanced
),
train AS (SELECT * FROM split WHERE split = 'train'),
long AS (
    SELECT 'lateral_dev_t' AS feature, lateral_dev_t AS v FROM train
    UNION ALL SELECT 'heading_error', heading_error FROM train
    UNION ALL SELECT 'speed_ratio', speed_ratio FROM train
    UNION ALL SELECT 'upcoming_curv', upcoming_curv FROM train
),
names AS (SELECT unnest(['lateral_dev_t', 'heading_error', 'speed_ratio', 'upcoming_curv']) AS feature)
SELECT n.feature, round(avg(v), 4) AS mean, round(stddev_samp(v), 4) AS std,
       round(quantile_cont(v, 0.5), 4) AS median, round(quantile_cont(v, 0.95), 4) AS p95
FROM names n LEFT JOIN long l ON l.feature = n.feature GROUP BY n.feature
