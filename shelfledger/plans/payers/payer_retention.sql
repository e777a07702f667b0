WITH visits AS (
    SELECT tender_openid, month_start, min(month_start) OVER (PARTITION BY tender_openid) AS cohort_month
    FROM payment_lines
    WHERE order_type = 'sale' AND tender_openid IS NOT NULL AND sale_day IS NOT NULL
),
counts AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
        count(DISTINCT tender_openid) AS active_payers
    FROM visits
    GROUP BY ALL
)
SELECT *, first_value(active_payers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_payers / cohort_size AS retention
FROM counts
