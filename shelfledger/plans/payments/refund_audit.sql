WITH totals AS (
    SELECT order_id, count(*) FILTER (order_type = 'refund') AS refund_lines,
        -sum(amount) FILTER (order_type = 'refund') AS money_out, sum(amount) FILTER (order_type = 'sale') AS money_in
    FROM latest_lines
    WHERE order_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, refund_lines, money_out::DOUBLE AS refunded, money_in::DOUBLE AS paid,
    CASE sign(money_out - money_in) WHEN 1 THEN 'excess' WHEN 0 THEN 'full' WHEN -1 THEN 'partial' ELSE 'no_sale' END
        AS finding
FROM totals
WHERE refund_lines > 0
