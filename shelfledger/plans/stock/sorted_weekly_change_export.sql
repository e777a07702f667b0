SELECT
    row_number() OVER (
        ORDER BY area NULLS FIRST, smalllei NULLS FIRST, typecolorid NULLS FIRST, weekofyear NULLS FIRST
    ) AS line_no,
    area, smalllei, typecolorid, weekofyear, sum(quantity)::BIGINT AS sumstock
FROM matched_movements
GROUP BY area, smalllei, typecolorid, weekofyear
