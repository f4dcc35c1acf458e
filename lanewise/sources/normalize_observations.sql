-- Cleaned observations: one row per tick, NULL for absent values, parsed corridor, wrapped heading.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
)
SELECT run_id, vehicle_id, t, make_timestamp(t * 1000) AS event_time, nullif(t_iso, '') AS t_iso, x, y,
       heading - 2 * pi() * ceil((heading - pi()) / (2 * pi())) AS heading, speed, corridor_len,
       nullif(lane_id, '') AS lane_id, nullif(road_id, '') AS road_id, nullif(speed_limit, 0) AS speed_limit,
       at_junction, nullif(junction_edge, '') AS junction_edge,
       CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
            THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE","heading":"DOUBLE","width":"DOUBLE","speed_limit":"DOUBLE","lane_id":"VARCHAR","road_id":"VARCHAR"}]') END AS corridor
FROM obs
