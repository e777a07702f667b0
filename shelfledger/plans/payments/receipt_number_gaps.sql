WITH receipts AS (
    SELECT store_code, TRY_CAST(order_no AS BIGINT) AS receipt
    FROM tenders
    WHERE store_code IS NOT NULL AND regexp_full_match(order_no, '[0-9]{1,18}')
)
SELECT store_code, receipt + 1 AS first_missing,
    lead(receipt) OVER (PARTITION BY store_code ORDER BY receipt) - 1 AS last_missing,
    last_missing - receipt AS missing_count
FROM receipts
QUALIFY missing_count > 0
