-- The ten largest totals per area.
WITH f AS (SELECT path, "offset", line, landed_at, regexp_extract_all(line, '[^\t]+') AS f FROM flow_log),
r AS (
  SELECT path, "offset", f[2] AS phone, CAST(f[8] AS BIGINT) AS up_flow, CAST(f[9] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 9 AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
),
t AS (SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
              CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow FROM r GROUP BY phone),
a AS (SELECT CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2 WHEN '138' THEN 3 WHEN '139' THEN 4 ELSE 5 END AS INTEGER) AS area, phone, sum_flow FROM t WHERE length(phone) >= 3),
k AS (SELECT area, row_number() OVER (PARTITION BY area ORDER BY sum_flow DESC, phone) AS rank, phone, sum_flow FROM a)
SELECT area, CAST(rank AS INTEGER) AS rank, phone, sum_flow FROM k WHERE rank <= 10
