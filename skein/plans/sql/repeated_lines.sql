-- Lines held by two or more rows, with copies and distinct paths.
SELECT line, count(*) AS copies, count(DISTINCT path) AS files
FROM corpus_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2
