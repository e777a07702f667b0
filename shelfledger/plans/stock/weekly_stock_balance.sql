SELECT area, smalllei, typecolorid, weekofyear,
    sum(quantity)::BIGINT AS sumstock,
    (sum(sum(quantity)) OVER (PARTITION BY area, smalllei, typecolorid ORDER BY weekofyear NULLS FIRST))::BIGINT
        AS sumsumstock
FROM matched_movements
GROUP BY area, smalllei, typecolorid, weekofyear
