-- Files, lines and bytes of text per landing day, each (path, offset) once.
SELECT CAST(landed_at AS DATE) AS day, count(DISTINCT path) AS files, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM (SELECT DISTINCT path, "offset", line, landed_at FROM flow_log) GROUP BY 1
