-- Snapshot samples per run, 10x10 m-ish grid cell (50 x 28 over 500 x 281 m) and sliding window.
WITH s AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY run_id, vehicle_id, t ORDER BY minute, x) = 1
),
g AS (
    SELECT run_id, t, CAST(floor(x / 500.0 * 50.0) AS INTEGER) AS col, CAST(floor(y / 281.0 * 28.0) AS INTEGER) AS "row"
    FROM s
),
w AS (
    SELECT *, unnest([floor(t / 5000) * 5000 - 5000, floor(t / 5000) * 5000]) AS ws FROM g
    WHERE col BETWEEN 0 AND 49 AND "row" BETWEEN 0 AND 27
)
SELECT run_id, make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws AS BIGINT) * 1000 + 10000000) AS window_end, col, "row", count(*) AS samples
FROM w GROUP BY run_id, ws, col, "row"
