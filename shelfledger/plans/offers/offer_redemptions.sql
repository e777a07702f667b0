WITH credited AS (
    SELECT order_unique_id, amount,
        (
            SELECT offer_id FROM offers o
            WHERE o.activity_id = p.activity_id
                AND p.sale_day BETWEEN coalesce(valid_from, p.sale_day) AND coalesce(valid_to, p.sale_day)
            ORDER BY valid_from DESC NULLS LAST, offer_id DESC
            LIMIT 1
        ) AS credited_to
    FROM payment_lines p
    WHERE order_type = 'sale' AND sale_day IS NOT NULL
)
SELECT offer_id, count(credited_to) AS line_count, count(DISTINCT order_unique_id) AS order_count,
    sum(amount)::DOUBLE AS amount, coalesce(order_count > max_uses, false) AS over_limit
FROM offers LEFT JOIN credited ON credited_to = offer_id
GROUP BY offer_id, max_uses
