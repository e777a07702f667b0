WITH periods AS (
    SELECT activity_id, coalesce(valid_from, DATE '0001-01-01') AS opens,
        coalesce(valid_to, DATE '9999-12-31') AS closes
    FROM offers
    WHERE activity_id IS NOT NULL AND opens <= closes
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM periods p WHERE p.activity_id = d.activity_id AND first_day BETWEEN opens AND closes)
            AS valid_offers
    FROM (SELECT DISTINCT activity_id, unnest([opens, closes + 1]) AS first_day FROM periods) d
),
changes AS (
    SELECT * FROM counted
    QUALIFY valid_offers IS DISTINCT FROM lag(valid_offers) OVER (PARTITION BY activity_id ORDER BY first_day)
)
SELECT activity_id, first_day, lead(first_day) OVER (PARTITION BY activity_id ORDER BY first_day) - 1 AS last_day,
    valid_offers, if(valid_offers = 0, 'gap', 'overlap') AS finding
FROM changes
QUALIFY last_day IS NOT NULL AND valid_offers <> 1
