WITH listed AS (
    SELECT typeid AS kuanid, color, count(*) AS listings
    FROM goods
    WHERE typeid IS NOT NULL AND color IS NOT NULL
    GROUP BY ALL
),
moved AS (
    SELECT kuanid, color, count(*) AS moves, sum(quantity) AS total FROM movements GROUP BY ALL
)
SELECT kuanid, color,
    CASE WHEN listings IS NULL THEN 'no_product' WHEN moves IS NULL THEN 'no_movement' ELSE 'multiplied' END AS finding,
    coalesce(listings, 0) AS goods_rows,
    coalesce(moves, 0) AS movement_rows,
    coalesce(total, 0)::BIGINT AS net_quantity,
    net_quantity * (goods_rows - 1) AS report_error
FROM listed FULL JOIN moved USING (kuanid, color)
WHERE listings IS NULL OR moves IS NULL OR listings > 1
