WITH versions AS (
    SELECT id, TRY_CAST(modified_time AS TIMESTAMP) AS valid_from, store_code, summary_status, amount
    FROM ranked_versions
    WHERE regexp_full_match(modified_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND modified_time >= '0001' AND valid_from IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY id, modified_time)
)
SELECT id, (row_number() OVER in_time)::INTEGER AS version_no, valid_from, lead(valid_from) OVER in_time AS valid_to,
    store_code, summary_status, amount,
    (amount::DECIMAL(19, 4) - lag(amount) OVER in_time)::DECIMAL(19, 4) AS amount_change
FROM versions
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
