WITH monthly AS (
    SELECT stockid, date_trunc('month', move_day)::DATE AS month_start, sum(quantity) AS total,
        sum(if(reasonbian = 'receipt', quantity, 0))::BIGINT AS received,
        sum(if(reasonbian = 'sale', quantity, 0))::BIGINT AS sold,
        sum(if(reasonbian = 'return', quantity, 0))::BIGINT AS returned,
        sum(if(reasonbian IN ('transfer_in', 'transfer_out'), quantity, 0))::BIGINT AS transferred,
        sum(if(reasonbian IN ('receipt', 'sale', 'return', 'transfer_in', 'transfer_out'), 0, quantity))::BIGINT
            AS adjusted
    FROM readable_movements
    GROUP BY ALL
)
SELECT stockid, month_start, (sum(total) OVER to_date - total)::BIGINT AS opening,
    received, sold, returned, transferred, adjusted, (sum(total) OVER to_date)::BIGINT AS closing
FROM monthly
WINDOW to_date AS (PARTITION BY stockid ORDER BY month_start)
