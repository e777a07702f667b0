WITH sent AS (
    SELECT stockid AS from_store, kuanid, color, move_day AS sent_day, -quantity::BIGINT AS units,
        count(*) AS dispatches
    FROM store_movements
    WHERE reasonbian = 'transfer_out' AND quantity < 0
    GROUP BY ALL
),
arrived AS (
    SELECT * FROM store_movements WHERE reasonbian = 'transfer_in'
)
SELECT s.*, a.stockid AS to_store, a.move_day AS arrived_day
FROM sent s
LEFT JOIN arrived a
    ON a.kuanid = s.kuanid AND a.color = s.color AND a.quantity = s.units
    AND a.stockid <> s.from_store AND a.move_day BETWEEN s.sent_day AND s.sent_day + 7
QUALIFY row_number() OVER (
    PARTITION BY s.from_store, s.kuanid, s.color, s.sent_day, s.units ORDER BY a.move_day, a.stockid
) = 1
