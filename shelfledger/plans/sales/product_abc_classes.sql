WITH sold AS (
    SELECT kuanid, color, sum(units)::BIGINT AS units FROM sales GROUP BY kuanid, color
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(units) OVER best_first - units AS better,
        sum(units) OVER () AS total
    FROM sold
    WINDOW best_first AS (ORDER BY units DESC, kuanid, color)
)
SELECT kuanid, color, units, place, (better + units) / total AS cumulative_share,
    CASE WHEN 100 * better < 80 * total THEN 'A' WHEN 100 * better < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
