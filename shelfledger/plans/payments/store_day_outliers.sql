WITH daily AS (
    SELECT store_code, sale_day, isodow(sale_day) AS weekday, sum(amount)::DECIMAL(34, 6) AS total
    FROM payment_lines
    WHERE store_code IS NOT NULL AND sale_day IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
),
centres AS (
    SELECT store_code, weekday, count(*) AS peers, list(total ORDER BY total) AS totals,
        (totals[(peers + 1) // 2] + totals[peers // 2 + 1]) * 0.5 AS centre
    FROM daily
    GROUP BY store_code, weekday
),
spreads AS (
    SELECT store_code, weekday, peers, centre, list(abs(total - centre) ORDER BY abs(total - centre)) AS distances,
        (distances[(peers + 1) // 2] + distances[peers // 2 + 1]) * 0.5 AS spread
    FROM daily JOIN centres USING (store_code, weekday)
    GROUP BY store_code, weekday, peers, centre
)
SELECT store_code, sale_day, total::DOUBLE AS day_total, centre::DOUBLE AS median_total,
    spread::DOUBLE AS median_deviation
FROM daily JOIN spreads USING (store_code, weekday)
WHERE peers >= 8 AND abs(total - centre) > 5 * spread
