SELECT area, sellmonth, kuanid, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY area, sellmonth))::BIGINT AS group_rows
FROM stock_moves
WHERE kuanid IS NOT NULL
GROUP BY area, sellmonth, kuanid
QUALIFY 100 * estimated_rows >= group_rows
