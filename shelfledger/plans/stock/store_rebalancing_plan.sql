WITH stores AS (
    SELECT area, kuanid, color, stockid,
        greatest(sum(quantity), 0)
            + sum(if(reasonbian = 'sale' AND quantity < 0 AND move_day >= DATE '2020-12-04', quantity, 0)) AS surplus
    FROM store_movements
    WHERE area IS NOT NULL AND move_day <= DATE '2020-12-31'
    GROUP BY ALL
),
queued AS (
    SELECT *,
        sum(abs(surplus)) OVER (PARTITION BY area, kuanid, color, sign(surplus) ORDER BY abs(surplus) DESC, stockid)
            AS last_unit,
        last_unit - abs(surplus) AS units_before
    FROM stores
)
SELECT area, kuanid, color, g.stockid AS from_store, t.stockid AS to_store,
    (least(g.last_unit, t.last_unit) - greatest(g.units_before, t.units_before))::BIGINT AS units
FROM queued g JOIN queued t USING (area, kuanid, color)
WHERE g.surplus > 0 AND t.surplus < 0 AND units > 0
