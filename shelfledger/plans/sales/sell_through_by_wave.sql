SELECT yearseason, boduan, smalllei,
    count(DISTINCT (kuanid, color)) AS products,
    sum(if(reasonbian = 'receipt', quantity, 0))::BIGINT AS received,
    -sum(if(reasonbian IN ('sale', 'return'), quantity, 0))::BIGINT AS net_sold,
    CASE WHEN received > 0 THEN net_sold / received END AS sell_through
FROM readable_movements JOIN product_master USING (kuanid, color)
GROUP BY yearseason, boduan, smalllei
