WITH carried AS (
    SELECT stockid, kuanid, count(*) OVER (PARTITION BY stockid) AS styles
    FROM stock_moves
    WHERE stockid IS NOT NULL AND kuanid IS NOT NULL
    GROUP BY stockid, kuanid
)
SELECT a.stockid AS store_a, b.stockid AS store_b, count(*) AS shared_styles,
    shared_styles / (a.styles + b.styles - shared_styles) AS similarity
FROM carried a JOIN carried b ON a.kuanid = b.kuanid AND a.stockid < b.stockid
GROUP BY a.stockid, b.stockid, a.styles, b.styles
HAVING 5 * shared_styles >= 2 * (a.styles + b.styles - shared_styles)
