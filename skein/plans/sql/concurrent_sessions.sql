-- The most different phones in session at one instant; it is reached where a line begins a session.
WITH f AS (SELECT path, "offset", landed_at, string_split(line, chr(9)) AS f FROM flow_log),
e AS (
  SELECT path, "offset", landed_at, CAST(f[1] AS BIGINT) AS ms, f[2] AS phone, f[3] AS access_point, f[5] AS host, f[6] AS category,
         f[10] AS status, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 10
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
u AS (SELECT DISTINCT access_point, phone, ms FROM e WHERE access_point <> ''),
p AS (
  SELECT a.access_point, a.ms, count(DISTINCT b.phone) AS phones
  FROM (SELECT DISTINCT access_point, ms FROM u) a
  JOIN u b ON a.access_point = b.access_point AND b.ms BETWEEN a.ms - 1800000 AND a.ms
  GROUP BY 1, 2
),
m AS (SELECT *, row_number() OVER (PARTITION BY access_point ORDER BY phones DESC, ms) AS place FROM p)
SELECT access_point, phones AS peak_phones, make_timestamp(ms * 1000) AS peak_at FROM m WHERE place = 1
