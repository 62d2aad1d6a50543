-- Records at positions 0 and 6, not aggregated, by descending total.
WITH f AS (SELECT regexp_extract_all(line, '[^\t]+') AS f FROM flow_log),
r AS (
  SELECT f[1] AS phone, CAST(f[7] AS BIGINT) AS up_flow, CAST(f[7] AS BIGINT) AS down_flow FROM f
  WHERE len(f) >= 7 AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
)
SELECT row_number() OVER (ORDER BY up_flow + down_flow DESC, phone, up_flow) AS pos, phone, up_flow, down_flow,
       up_flow + down_flow AS sum_flow FROM r
