-- Milliseconds from an observation to the command that answers it, by the first copy of each message.
WITH m AS (
    SELECT capture_id, ts, split_part(subject, '.', 2) AS kind, data FROM bus_messages
    WHERE (subject LIKE 'sim.obs.%' OR subject LIKE 'sim.cmd.%') AND coalesce(json_valid(data), false) AND starts_with(ltrim(data), '{')
),
s AS (
    SELECT capture_id, kind, ts, json_extract_string(data, '$.id') AS id, CAST(json_extract(data, '$.t') AS DOUBLE) AS t FROM m
    WHERE json_type(data, '$.t') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(data, '$.id') = 'VARCHAR'
),
o AS (SELECT capture_id, id, t, min(ts) AS ts FROM s WHERE kind = 'obs' GROUP BY ALL),
c AS (SELECT capture_id, id, t, min(ts) AS ts FROM s WHERE kind = 'cmd' GROUP BY ALL),
l AS (SELECT o.capture_id, o.id, (c.ts - o.ts) * 1000 AS ms FROM o LEFT JOIN c USING (capture_id, id, t)),
p AS (
    SELECT capture_id, id AS vehicle_id, count(*) AS observations, count(ms) AS answered,
           quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms
    FROM l GROUP BY ALL
)
SELECT *, p95_ms < 30 AS on_target FROM p
