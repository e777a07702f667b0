WITH daily AS (
    SELECT stockid, move_day, area, owner, stocktype
    FROM movements
    WHERE move_day IS NOT NULL AND stockid || area || owner || stocktype IS NOT NULL
    GROUP BY stockid, move_day, area, owner, stocktype
    QUALIFY row_number() OVER (PARTITION BY stockid, move_day ORDER BY count(*) DESC, area, owner, stocktype) = 1
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY stockid ORDER BY move_day)
            - row_number() OVER (PARTITION BY stockid, area, owner, stocktype ORDER BY move_day) AS run
    FROM daily
)
SELECT stockid, min(move_day) AS valid_from,
    lead(min(move_day)) OVER (PARTITION BY stockid ORDER BY min(move_day)) AS valid_to,
    area, owner, stocktype, count(*) AS active_days
FROM runs
GROUP BY stockid, area, owner, stocktype, run
