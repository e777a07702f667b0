WITH aged AS (
    SELECT smalllei, kuanid, color, units AS sold,
        ((move_day - min(move_day) OVER (PARTITION BY kuanid, color)) // 7)::INTEGER AS age_week
    FROM sales JOIN product_master USING (kuanid, color)
)
SELECT smalllei, age_week, sum(sold)::BIGINT AS units, count(DISTINCT (kuanid, color)) AS products,
    sum(sum(sold)) OVER (PARTITION BY smalllei ORDER BY age_week) / sum(sum(sold)) OVER (PARTITION BY smalllei)
        AS cumulative_share
FROM aged
GROUP BY smalllei, age_week
