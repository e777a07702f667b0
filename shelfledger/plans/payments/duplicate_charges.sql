WITH charges AS (
    SELECT id, lag(id) OVER in_time AS previous_id, store_code, tender_openid, amount,
        date_diff('second', lag(line_time) OVER in_time, line_time) AS gap
    FROM latest_lines
    WHERE order_type = 'sale' AND line_time IS NOT NULL AND amount > 0
        AND store_code IS NOT NULL AND tender_openid IS NOT NULL
    WINDOW in_time AS (PARTITION BY store_code, tender_openid, amount ORDER BY line_time, id)
)
SELECT * EXCLUDE (gap), gap::INTEGER AS gap_seconds FROM charges WHERE gap <= 120
