WITH delivered AS (
    SELECT nullif(store_code, '') AS store_code, list_value(*COLUMNS(*)) AS cells FROM tenders
)
SELECT store_code, 1::BIGINT AS file_count, count(*) AS row_count,
    sum(len([cell FOR cell IN cells IF cell IS NULL OR cell = '']))::BIGINT AS null_fields,
    sum(list_sum([coalesce(length(cell), 0) FOR cell IN cells]))::BIGINT AS char_count
FROM delivered
GROUP BY store_code
