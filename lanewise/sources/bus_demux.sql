-- Per message: kind, subject vehicle, event time and validity.
WITH m AS (
    SELECT msg_id, capture_id, subject, data, split_part(subject, '.', 2) AS kind,
           nullif(split_part(subject, '.', 3), '') AS sv,
           coalesce(json_valid(data), false) AND starts_with(ltrim(data), '{') AS obj
    FROM bus_messages
),
f AS (
    SELECT *,
           CASE WHEN obj THEN json_type(data, '$.t') IN ('UBIGINT', 'BIGINT', 'DOUBLE') ELSE false END AS t_ok,
           CASE WHEN obj THEN json_type(data, '$.id') = 'VARCHAR' AND json_extract_string(data, '$.id') = sv ELSE false END AS id_ok
    FROM m
),
g AS (
    SELECT *, CASE WHEN kind IN ('obs', 'cmd') THEN obj AND t_ok AND coalesce(id_ok, false)
                   WHEN kind = 'snapshots' THEN obj AND t_ok ELSE obj END AS valid
    FROM f
)
SELECT msg_id, capture_id, kind, CASE WHEN kind IN ('obs', 'cmd') THEN sv END AS vehicle_id,
       CASE WHEN valid AND t_ok THEN CAST(json_extract(data, '$.t') AS BIGINT) END AS event_t, valid
FROM g
