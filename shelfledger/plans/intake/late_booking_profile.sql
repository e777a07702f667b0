WITH delays AS (
    SELECT area, date_diff('month', move_day, try_strptime(sellmonth, '%Y%m')::DATE)::INTEGER AS months_late
    FROM movements
    WHERE regexp_full_match(sellmonth, '[0-9]{6}') AND sellmonth >= '0001'
)
SELECT area, months_late, count(*) AS movements,
    sum(count(*)) OVER (PARTITION BY area ORDER BY months_late) / sum(count(*)) OVER (PARTITION BY area)
        AS cumulative_share
FROM delays
WHERE months_late IS NOT NULL
GROUP BY area, months_late
