-- Lines equal to the previous line (by offset) of the same file, each (path, offset) once.
WITH d AS (SELECT DISTINCT path, "offset", line FROM flow_log),
p AS (SELECT path, "offset", line, lag(line) OVER (PARTITION BY path ORDER BY "offset") AS previous FROM d)
SELECT path, "offset", line FROM p WHERE line = previous
