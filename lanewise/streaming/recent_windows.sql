-- The five latest closed congestion windows per capture.
SELECT c.*, CAST(dense_rank() OVER (PARTITION BY capture_id ORDER BY window_end DESC) AS INTEGER) AS rank_from_latest
FROM (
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
    SELECT *, t < max(CASE WHEN kind = 'obs' AND t_ok AND speed_ok THEN t END) OVER (
                  PARTITION BY capture_id ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS late
    FROM o WHERE kind = 'obs' AND t_ok AND speed_ok
),
k AS (SELECT * FROM v WHERE NOT coalesce(late, false)),
lim AS (SELECT max(t) - 10000 AS wm FROM k),
w AS (
    SELECT *, unnest([floor(t / 5000) * 5000 - 5000, floor(t / 5000) * 5000]) AS ws FROM k
)
SELECT capture_id, make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws AS BIGINT) * 1000 + 10000000) AS window_end, lane_id, count(*) AS n,
       avg(speed) AS avg_speed, avg(speed_limit) AS avg_limit, 1 - avg(speed) / avg(speed_limit) AS congestion_score
FROM w WHERE lane_id IS NOT NULL AND speed_limit > 0 AND ws + 10000 <= (SELECT wm FROM lim)
GROUP BY capture_id, ws, lane_id
) c
QUALIFY dense_rank() OVER (PARTITION BY capture_id ORDER BY window_end DESC) <= 5
