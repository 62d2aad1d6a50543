-- Files holding more rows than distinct (path, offset) lines.
SELECT path, count(*) AS rows, count(DISTINCT "offset") AS lines, count(*) - count(DISTINCT "offset") AS extra_rows
FROM flow_log GROUP BY path HAVING count(*) > count(DISTINCT "offset")
