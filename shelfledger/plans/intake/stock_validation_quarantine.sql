WITH checked AS (
    SELECT * EXCLUDE (move_day, quantity),
        CASE
            WHEN '' IN (coalesce(area, ''), coalesce(kuanid, ''), coalesce(color, '')) THEN 'missing_key'
            WHEN move_day IS NULL THEN 'bad_date'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN NOT EXISTS (SELECT 1 FROM goods g WHERE g.typeid = m.kuanid AND g.color = m.color)
                THEN 'unknown_product'
        END AS problem
    FROM movements m
)
SELECT * FROM checked WHERE problem IS NOT NULL
