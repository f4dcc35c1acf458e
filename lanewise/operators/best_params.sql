-- Sweep point with the least mean absolute replayed lateral error.
WITH obs AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, corridor_json NULLS LAST) = 1
),
p AS (
    SELECT run_id, vehicle_id, t, x, y, heading, speed,
           CASE WHEN CASE WHEN json_valid(corridor_json) THEN json_type(corridor_json) = 'ARRAY' ELSE false END
                THEN from_json(corridor_json, '[{"x":"DOUBLE","y":"DOUBLE","heading":"DOUBLE","speed_limit":"DOUBLE"}]') END AS pts
    FROM obs
),
pts AS (
    SELECT run_id, vehicle_id, t, x, y, unnest(pts) AS q, unnest(range(len(pts))) AS idx FROM p WHERE len(pts) > 0
),
near AS (
    SELECT run_id, vehicle_id, t, q.x AS px, q.y AS py, q.heading AS ph FROM pts
    WHERE q.x IS NOT NULL AND q.y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t
                               ORDER BY (x - q.x) * (x - q.x) + (y - q.y) * (y - q.y), idx) = 1
),
base AS (
    SELECT p.*, (p.x - n.px) * sin(n.ph) - (p.y - n.py) * cos(n.ph) AS e, ((n.ph - p.heading) - 2 * pi() * ceil(((n.ph - p.heading) - pi()) / (2 * pi()))) AS he
    FROM p LEFT JOIN near n ON n.run_id = p.run_id AND n.vehicle_id = p.vehicle_id AND n.t = p.t
),
grid AS (
    SELECT k, h FROM (SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0]) AS k)
    CROSS JOIN (SELECT unnest([10, 15, 20, 25, 30]) AS h)
),
replay AS (
    SELECT b.run_id, b.vehicle_id, b.t, g.k AS k_lateral, g.h AS prebrake_horizon, b.e AS signed_lateral_m,
           b.he AS heading_error,
           CASE WHEN coalesce(len(b.pts), 0) > 0
                THEN least(greatest(b.he + atan2(g.k * b.e, b.speed + 0.3), -0.5), 0.5) ELSE 0.0 END AS steer,
           CASE WHEN coalesce(len(b.pts), 0) > 0
                THEN least(greatest(1.2 * (list_min(list_transform(b.pts[1:g.h], lambda q: q.speed_limit))
                                           * greatest(0.4, 1.0 - 0.5 * abs(b.e)) - b.speed), -4.0), 2.0)
                ELSE -2.0 END AS accel
    FROM base b CROSS JOIN grid g
)
, per AS (
    SELECT k_lateral, prebrake_horizon, avg(abs(signed_lateral_m)) AS mean_abs_error, avg(abs(steer)) AS mean_abs_steer
    FROM replay WHERE signed_lateral_m IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM per ORDER BY mean_abs_error, mean_abs_steer, k_lateral, prebrake_horizon LIMIT 1
