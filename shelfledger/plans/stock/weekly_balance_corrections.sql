SELECT area, kuanid, color, week_start,
    (sum(sum(if(sellmonth <= '202009', quantity, 0))) OVER to_date)::BIGINT AS reported,
    (sum(sum(quantity)) OVER to_date)::BIGINT AS corrected
FROM readable_movements
WHERE move_day <= DATE '2020-09-30'
GROUP BY area, kuanid, color, week_start
WINDOW to_date AS (PARTITION BY area, kuanid, color ORDER BY week_start)
QUALIFY reported <> corrected
