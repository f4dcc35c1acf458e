-- Announced fleet against vehicles seen per capture.
WITH fleet AS (
    SELECT capture_id, data FROM bus_messages
    WHERE subject = 'sim.vehicles' AND coalesce(json_valid(data), false) AND starts_with(ltrim(data), '{')
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY ts DESC, msg_id DESC) = 1
),
desired AS (
    SELECT DISTINCT capture_id, json_extract_string(vv, '$.id') AS vehicle_id
    FROM (SELECT capture_id, unnest(CAST(json_extract(data, '$.vehicles') AS JSON[])) AS vv FROM fleet
          WHERE json_type(data, '$.vehicles') = 'ARRAY')
    WHERE json_extract_string(vv, '$.id') IS NOT NULL
),
running AS (
    SELECT DISTINCT capture_id, json_extract_string(data, '$.id') AS vehicle_id FROM bus_messages
    WHERE starts_with(subject, 'sim.obs.') AND coalesce(json_valid(data), false) AND starts_with(ltrim(data), '{')
      AND json_type(data, '$.id') = 'VARCHAR'
)
SELECT coalesce(d.capture_id, r.capture_id) AS capture_id, coalesce(d.vehicle_id, r.vehicle_id) AS vehicle_id,
       CASE WHEN d.vehicle_id IS NOT NULL AND r.vehicle_id IS NOT NULL THEN 'keep'
            WHEN d.vehicle_id IS NOT NULL THEN 'create' ELSE 'remove' END AS action
FROM desired d FULL OUTER JOIN running r ON d.capture_id = r.capture_id AND d.vehicle_id = r.vehicle_id
