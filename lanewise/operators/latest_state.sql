-- Latest pose per run and vehicle.
SELECT run_id, vehicle_id, t, x, y,
       heading - 2 * pi() * ceil((heading - pi()) / (2 * pi())) AS heading,
       length, width, nullif(color, '') AS color
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id ORDER BY t DESC, minute, x) = 1
