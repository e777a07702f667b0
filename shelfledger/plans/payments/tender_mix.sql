WITH mix AS (
    SELECT store_code, month_start, tender_dept_name, tender_company, count(*) AS line_count,
        sum(if(amount > 0, amount, 0)) AS money_in, sum(if(amount < 0, -amount, 0)) AS money_out
    FROM payment_lines
    WHERE sale_day IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (money_in, money_out), money_in::DOUBLE AS paid_in, money_out::DOUBLE AS paid_out,
    paid_in / nullif(sum(money_in) OVER (PARTITION BY store_code, month_start), 0)::DOUBLE AS paid_in_share
FROM mix
