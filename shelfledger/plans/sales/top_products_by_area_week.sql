WITH ranked AS (
    SELECT area, week_start,
        (row_number() OVER (PARTITION BY area, week_start ORDER BY sum(units) DESC, kuanid, color))::INTEGER AS place,
        kuanid, color, sum(units)::BIGINT AS units
    FROM sales
    WHERE area IS NOT NULL
    GROUP BY area, week_start, kuanid, color
)
SELECT r.*, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.area = r.area AND p.kuanid = r.kuanid AND p.color = r.color AND p.week_start = r.week_start - 7
WHERE r.place <= 10
