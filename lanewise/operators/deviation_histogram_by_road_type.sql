-- Histogram (0.25 m bins) of deviation per road type of the run's map.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
parsed AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                   THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE"}]') END AS pts
    FROM obs
),
kept AS (
    SELECT run_id, nullif(road_id, '') AS road_id, speed, corridor_len,
           list_min(list_transform(list_filter(pts, lambda p: p.x IS NOT NULL AND p.y IS NOT NULL),
                    lambda p: sqrt((x - p.x) * (x - p.x) + (y - p.y) * (y - p.y)))) AS dev
    FROM parsed
),
roads AS (
    SELECT map_id, r.id AS road_id, r.kind AS kind, ord
    FROM (SELECT map_id, unnest(roads) AS r, unnest(range(len(roads))) AS ord FROM road_maps)
),
first_roads AS (
    SELECT map_id, road_id, kind FROM roads
    QUALIFY row_number() OVER (PARTITION BY map_id, road_id ORDER BY ord) = 1
),
typed AS (
    SELECT k.dev, coalesce(fr.kind, 'unknown') AS road_type
    FROM kept k
    LEFT JOIN runs ru ON ru.run_id = k.run_id
    LEFT JOIN first_roads fr ON fr.map_id = ru.map_id AND fr.road_id = k.road_id
    WHERE k.speed > 0.1 AND k.corridor_len > 0 AND k.dev IS NOT NULL
),
binned AS (SELECT road_type, floor(dev / 0.25) * 0.25 AS bin_start FROM typed)
SELECT road_type, bin_start, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY road_type) AS share
FROM binned GROUP BY road_type, bin_start
