-- Deduplicated observations with minute recomputed from event time.
SELECT run_id, strftime(make_timestamp(t * 1000), '%Y%m%dT%H%M') AS minute, t, vehicle_id, x, y, heading, speed,
       corridor_len, lane_id, road_id, speed_limit, at_junction, junction_edge, corridor_json, t_iso
FROM observations
QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
