SELECT stockid, kuanid, color, reasonbian, move_day AS sell_day, quantity,
    (sum(quantity) OVER (PARTITION BY stockid, kuanid, color ORDER BY move_day NULLS FIRST))::BIGINT AS balance
FROM movements
