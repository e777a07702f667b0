WITH daily AS (
    SELECT stockid, move_day, -sum(if(reasonbian IN ('sale', 'return'), quantity, 0)) AS sold,
        sum(sum(quantity)) OVER (PARTITION BY stockid ORDER BY move_day) AS closing
    FROM readable_movements
    WHERE stockid IS NOT NULL
    GROUP BY stockid, move_day
),
calendar AS (
    SELECT stockid, unnest(generate_series(
        date_trunc('month', min(move_day)), greatest(max(move_day), DATE '2020-12-31'), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM daily
    GROUP BY stockid
),
months AS (
    SELECT stockid, month_start, sum(sold)::BIGINT AS net_sold
    FROM (
        SELECT stockid, date_trunc('month', move_day)::DATE AS month_start, sold FROM daily
        UNION ALL
        SELECT calendar.stockid, month_start, 0
        FROM calendar ASOF JOIN daily ON calendar.stockid = daily.stockid AND month_start > move_day
        WHERE closing > 0 AND date_trunc('month', move_day) <> DATE '2000-01-01'
    )
    GROUP BY ALL
),
every_day AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS move_day FROM months
)
SELECT stockid, month_start, net_sold, avg(coalesce(closing, 0)) AS mean_stock,
    CASE WHEN mean_stock > 0 THEN net_sold / mean_stock END AS turnover
FROM every_day ASOF LEFT JOIN daily USING (stockid, move_day)
GROUP BY stockid, month_start, net_sold
