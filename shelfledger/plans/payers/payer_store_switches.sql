WITH steps AS (
    SELECT tender_openid, store_code AS to_store,
        lag(store_code) OVER (PARTITION BY tender_openid ORDER BY line_time, store_code) AS from_store
    FROM clean_latest_lines
    WHERE order_type = 'sale' AND tender_openid IS NOT NULL AND store_code IS NOT NULL AND line_time IS NOT NULL
)
SELECT from_store, to_store, count(*) AS switches, count(DISTINCT tender_openid) AS payers
FROM steps
WHERE from_store <> to_store
GROUP BY ALL
