-- The nearest vehicle ahead in each corridor: every pair of vehicles of a tick is measured against every corridor point.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
p AS (
    SELECT run_id, vehicle_id, t, x, y, speed,
           list_filter(CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                            THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE","width":"DOUBLE"}]') END,
                       lambda q: q.x IS NOT NULL AND q.y IS NOT NULL AND q.width IS NOT NULL) AS pts
    FROM obs
),
points AS (
    SELECT run_id, vehicle_id, t, speed, i, pts[i] AS q,
           CASE WHEN i > 1 THEN sqrt((pts[i].x - pts[i - 1].x) * (pts[i].x - pts[i - 1].x) + (pts[i].y - pts[i - 1].y) * (pts[i].y - pts[i - 1].y)) ELSE 0 END AS step
    FROM (SELECT *, unnest(range(1, len(pts) + 1)) AS i FROM p)
),
measured AS (
    SELECT *, sum(step) OVER (PARTITION BY run_id, vehicle_id, t ORDER BY i) AS gap FROM points
),
nearest AS (
    SELECT m.*, o.vehicle_id AS leader_id, o.speed AS leader_speed,
           sqrt((m.q.x - o.x) * (m.q.x - o.x) + (m.q.y - o.y) * (m.q.y - o.y)) AS off
    FROM measured m JOIN p o ON o.run_id = m.run_id AND o.t = m.t AND o.vehicle_id <> m.vehicle_id
    QUALIFY row_number() OVER (PARTITION BY m.run_id, m.vehicle_id, m.t, o.vehicle_id ORDER BY off, i) = 1
)
SELECT run_id, vehicle_id, t, leader_id, gap AS gap_m, CASE WHEN speed > 0 THEN gap / speed END AS headway_s, speed - leader_speed AS closing_speed
FROM nearest WHERE i > 1 AND off < q.width / 2
QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY gap, leader_id) = 1
