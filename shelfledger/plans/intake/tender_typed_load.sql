WITH spelled AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                THEN try_strptime(sale_date[:10], '%Y-%m-%d')
            WHEN regexp_full_match(sale_date, '[0-9]{8}') THEN try_strptime(sale_date, '%Y%m%d')
            WHEN regexp_full_match(sale_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(sale_date, '%Y/%m/%d')
        END::DATE + clock_time AS sold_at
    FROM payment_lines
    WHERE sale_date >= '0001'
)
SELECT id, order_unique_id, order_type,
    translate(trim(store_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS store_code,
    sold_at, amount
FROM spelled
WHERE sold_at IS NOT NULL AND amount IS NOT NULL AND trim(store_code, ' ') <> ''
