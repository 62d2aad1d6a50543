-- Log lines the totals job cannot parse, one row per (path, offset).
WITH d AS (SELECT DISTINCT path, "offset", line FROM flow_log),
f AS (SELECT path, "offset", line, regexp_extract_all(line, '[^\t]+') AS f FROM d),
c AS (
  SELECT path, "offset", line,
         CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) < 9 THEN 'short'
              WHEN NOT (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
                        AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL) THEN 'bad_volume'
         END AS reason FROM f
)
SELECT path, "offset", reason, line FROM c WHERE reason IS NOT NULL
