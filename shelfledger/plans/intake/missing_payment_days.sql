WITH unpaid AS (
    SELECT stockid, move_day, sum(units) AS units
    FROM sales ANTI JOIN payment_lines ON store_code = stockid AND sale_day = move_day
    WHERE stockid IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT stockid AS store_code, move_day AS first_day
    FROM unpaid ANTI JOIN unpaid eve ON eve.stockid = unpaid.stockid AND eve.move_day + 1 = unpaid.move_day
)
SELECT store_code, first_day, max(move_day) AS last_day, count(*) AS selling_days, sum(units)::BIGINT AS units
FROM unpaid ASOF JOIN starts ON stockid = store_code AND move_day >= first_day
GROUP BY ALL
