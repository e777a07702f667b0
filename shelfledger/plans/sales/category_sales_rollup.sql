SELECT (4 - bit_count(grouping(area, biglei, midlei, smalllei)))::INTEGER AS depth, area, biglei, midlei, smalllei,
    sum(units)::BIGINT AS units,
    sum(units::DECIMAL(20, 0) * price)::DOUBLE AS list_value,
    count(DISTINCT (kuanid, color)) AS products
FROM sales JOIN product_master USING (kuanid, color)
GROUP BY ROLLUP (area, biglei, midlei, smalllei)
HAVING count(*) > 0
