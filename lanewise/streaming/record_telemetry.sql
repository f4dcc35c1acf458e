-- Recorded observations from valid observation messages.
WITH m AS (
    SELECT msg_id, capture_id, ts, subject, data, split_part(subject, '.', 2) AS kind,
           coalesce(json_valid(data), false) AND starts_with(ltrim(data), '{') AS obj
    FROM bus_messages
),
f AS (
    SELECT *,
           obj AND coalesce(json_type(data, '$.t') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS t_ok,
           obj AND coalesce(json_type(data, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS speed_ok,
           obj AND coalesce(json_type(data, '$.x') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
               AND coalesce(json_type(data, '$.y') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS xy_ok,
           obj AND coalesce(json_type(data, '$.id') = 'VARCHAR', false) AS id_ok
    FROM m
),
o AS (
    SELECT msg_id, capture_id, ts, kind, t_ok, speed_ok, xy_ok, id_ok,
           CASE WHEN t_ok THEN CAST(json_extract(data, '$.t') AS BIGINT) END AS t,
           CASE WHEN speed_ok THEN CAST(json_extract(data, '$.speed') AS DOUBLE) END AS speed,
           CASE WHEN xy_ok THEN CAST(json_extract(data, '$.x') AS DOUBLE) END AS x,
           CASE WHEN xy_ok THEN CAST(json_extract(data, '$.y') AS DOUBLE) END AS y,
           CASE WHEN id_ok THEN json_extract_string(data, '$.id') END AS id,
           CASE WHEN obj THEN json_extract_string(data, '$.lane_corridor[0].lane_id') END AS lane_id,
           CASE WHEN obj THEN TRY_CAST(json_extract(data, '$.lane_corridor[0].speed_limit') AS DOUBLE) END AS speed_limit,
           CASE WHEN obj THEN json_extract(data, '$.junction') IS NOT NULL AND json_type(data, '$.junction') <> 'NULL' END AS has_junction,
           CASE WHEN obj THEN json_extract_string(data, '$.junction.at_edge') END AS at_edge,
           data
    FROM f
)
SELECT capture_id AS run_id, strftime(make_timestamp(t * 1000), '%Y%m%dT%H%M') AS minute, t,
       json_extract_string(data, '$.t_iso') AS t_iso, id AS vehicle_id, x, y,
       TRY_CAST(json_extract(data, '$.heading') AS DOUBLE) AS heading, speed,
       coalesce(json_array_length(data, '$.lane_corridor'), 0) AS corridor_len,
       lane_id, json_extract_string(data, '$.lane_corridor[0].road_id') AS road_id, speed_limit,
       coalesce(has_junction, false) AS at_junction, at_edge AS junction_edge,
       coalesce(from_json(json_extract(data, '$.lane_corridor'), '[{"x":"DOUBLE","y":"DOUBLE","heading":"DOUBLE","width":"DOUBLE","speed_limit":"DOUBLE","lane_id":"VARCHAR","road_id":"VARCHAR"}]'), []) AS corridor
FROM o WHERE kind = 'obs' AND msg_id IN (SELECT msg_id FROM bus_messages WHERE starts_with(subject, 'sim.obs.'))
  AND t_ok AND xy_ok AND speed_ok AND id_ok
