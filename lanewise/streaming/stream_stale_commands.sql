-- Command in force at each observation tick closed by the final watermark.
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
),
v AS (
    SELECT *, t < max(CASE WHEN kind = 'obs' AND t_ok AND id_ok THEN t END) OVER (
                  PARTITION BY capture_id ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS late
    FROM o WHERE kind = 'obs' AND t_ok AND id_ok
),
ob AS (SELECT DISTINCT capture_id, id, t FROM v WHERE NOT coalesce(late, false)),
cm AS (
    SELECT msg_id, capture_id, id, t, CAST(json_extract(data, '$.desired_accel') AS DOUBLE) AS a,
           CAST(json_extract(data, '$.desired_steer') AS DOUBLE) AS s
    FROM o WHERE kind = 'cmd' AND t_ok AND id_ok
      AND coalesce(json_type(data, '$.desired_accel') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
      AND coalesce(json_type(data, '$.desired_steer') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
),
j AS (
    SELECT ob.capture_id, ob.id, ob.t, c.t AS ct, c.a, c.s
    FROM ob LEFT JOIN cm c ON c.capture_id = ob.capture_id AND c.id = ob.id AND c.t < ob.t
    QUALIFY row_number() OVER (PARTITION BY ob.capture_id, ob.id, ob.t ORDER BY c.t DESC NULLS LAST, c.msg_id DESC) = 1
)
SELECT capture_id, id AS vehicle_id, t, t - ct AS command_age_ms, (ct IS NULL OR t - ct > 250) AS stale,
       CASE WHEN ct IS NULL OR t - ct > 250 THEN -2.0 ELSE a END AS applied_accel,
       CASE WHEN ct IS NULL OR t - ct > 250 THEN 0.0 ELSE s END AS applied_steer
FROM j
