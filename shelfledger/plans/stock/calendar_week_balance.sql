WITH weekly AS (
    SELECT area, smalllei, typecolorid, date_trunc('week', move_day)::DATE AS week_start, sum(quantity) AS quantity
    FROM matched_movements
    WHERE move_day IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
every_week AS (
    SELECT area, smalllei, typecolorid,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start, 0 AS quantity
    FROM weekly
    GROUP BY area, smalllei, typecolorid
)
SELECT area, smalllei, typecolorid, week_start,
    isoyear(week_start)::INTEGER AS iso_year,
    weekofyear(week_start)::INTEGER AS weekofyear,
    sum(quantity)::BIGINT AS sumstock,
    (sum(sum(quantity)) OVER (PARTITION BY area, smalllei, typecolorid ORDER BY week_start))::BIGINT AS sumsumstock
FROM (SELECT * FROM weekly UNION ALL SELECT * FROM every_week)
GROUP BY area, smalllei, typecolorid, week_start
