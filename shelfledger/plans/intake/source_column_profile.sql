-- The outer joins give each table a row of no weight even when it is empty.
WITH cells AS (
    SELECT 'goods' AS table_name, column_name, cell, weight
    FROM ((SELECT 1 AS anchor) LEFT JOIN (SELECT *, 1 AS weight FROM goods) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (anchor, weight))))
    UNION ALL
    SELECT 'stock_moves', column_name, cell, weight
    FROM ((SELECT 1 AS anchor) LEFT JOIN (SELECT *, 1 AS weight FROM stock_moves) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (anchor, weight))))
    UNION ALL
    SELECT 'tenders', column_name, cell, weight
    FROM ((SELECT 1 AS anchor) LEFT JOIN (SELECT *, 1 AS weight FROM tenders) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (anchor, weight))))
    UNION ALL
    SELECT 'students', column_name, cell, weight
    FROM ((SELECT 1 AS anchor) LEFT JOIN (SELECT *, 1 AS weight FROM students) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (anchor, weight))))
),
counted AS (
    SELECT table_name, column_name, cell, count(weight) AS uses FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
    sum(uses)::BIGINT AS row_count,
    sum(if(cell IS NULL, uses, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY uses DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(if(cell IS NULL, 0, uses)) AS top_count
FROM counted
GROUP BY table_name, column_name
