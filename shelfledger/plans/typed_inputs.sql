-- The source tables with their text read into types.
WITH movements AS (
    SELECT *,
        CASE WHEN regexp_full_match(selldate, '[0-9]{8}') AND selldate >= '0001'
            THEN try_strptime(selldate, '%Y%m%d')::DATE END AS move_day,
        TRY_CAST(regexp_extract(numbian, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS quantity
    FROM stock_moves
),
readable_movements AS (
    SELECT *, date_trunc('week', move_day)::DATE AS week_start
    FROM movements
    WHERE move_day IS NOT NULL AND quantity IS NOT NULL
),
store_movements AS (
    SELECT * FROM readable_movements WHERE stockid IS NOT NULL AND kuanid IS NOT NULL AND color IS NOT NULL
),
sales AS (
    SELECT *, -quantity::BIGINT AS units
    FROM readable_movements
    WHERE reasonbian = 'sale' AND quantity < 0 AND kuanid IS NOT NULL AND color IS NOT NULL
),
matched_movements AS (
    SELECT m.*, g.smalllei, g.typecolorid, weekofyear(m.move_day)::INTEGER AS weekofyear
    FROM movements m JOIN goods g ON g.typeid = m.kuanid AND g.color = m.color
),
weekly_changes_from_csv AS (
    SELECT nullif(area, '') AS area, nullif(smalllei, '') AS smalllei, nullif(typecolorid, '') AS typecolorid,
        weekofyear, sum(quantity)::BIGINT AS sumstock
    FROM matched_movements
    WHERE kuanid <> '' AND color <> ''
    GROUP BY 1, 2, 3, 4
),
priced_goods AS (
    SELECT *, typeid AS kuanid,
        CASE WHEN regexp_full_match(sellprice, '[0-9]{1,9}([.][0-9]{1,2})?')
            THEN TRY_CAST(sellprice AS DECIMAL(11, 2)) END AS price
    FROM goods
),
product_master AS (
    SELECT * FROM priced_goods
    QUALIFY row_number() OVER (
        PARTITION BY typeid, color
        ORDER BY typecolorid, biglei, midlei, smalllei, gendar, yearseason, goodsyear, goodsseason, sellmonth, selltpt,
            dingscore, yunyingscore, boduan, sellprice, serialid, bantype
    ) = 1
),
payment_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(tender_detail_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(tender_detail_amount, ' ') AS DECIMAL(18, 4)) END AS amount,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date >= '0001'
            THEN TRY_CAST(sale_date AS DATE) END AS sale_day,
        CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND business_date >= '0001'
            THEN TRY_CAST(business_date AS DATE) END AS business_day,
        CASE WHEN regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(sale_time AS TIME) END AS clock_time,
        sale_day + clock_time AS line_time,
        date_trunc('month', sale_day)::DATE AS month_start
    FROM tenders
),
ranked_versions AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id
            ORDER BY modified_time DESC, create_time DESC, order_unique_id DESC, uuid DESC, store_code DESC,
                business_date DESC, sale_date DESC, sale_time DESC, order_type DESC, order_no DESC, tender_openid DESC,
                tender_no DESC, tender_company DESC, tender_quantity DESC, tender_detail_amount DESC,
                tender_description DESC, tender_dept_name DESC, tender_dept_id DESC, activity_id DESC,
                activity_abbreviation DESC, summary_status DESC, business_type DESC, order_number DESC, order_id DESC
        ) AS recency
    FROM payment_lines
    WHERE id IS NOT NULL
),
latest_lines AS (
    SELECT * FROM ranked_versions WHERE recency = 1
),
clean_latest_lines AS (
    SELECT * REPLACE (
        nullif(translate(trim(store_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            AS store_code
    )
    FROM latest_lines
),
student_cohorts AS (
    SELECT *,
        CASE TRY_CAST(regexp_extract(birth, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) // 10
            WHEN 198 THEN '80后' WHEN 199 THEN '90后' WHEN 200 THEN '00后' WHEN 201 THEN '10后' ELSE '20后'
        END AS split
    FROM students
),
file_lines AS (
    SELECT file_key, generate_subscripts(ended_lines, 1) AS line_no, rtrim(unnest(ended_lines), e'\r\n') AS line
    FROM (
        SELECT file_key,
            regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS ended_lines
        FROM landing_files
    )
),
csv_lines AS (
    SELECT file_key, line_no,
        [
            nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ] AS cells,
        first_value(len(cells)) OVER (PARTITION BY file_key ORDER BY line_no) AS header_fields,
        line_no > min(line_no) OVER (PARTITION BY file_key) AS is_data,
        TRY_CAST(regexp_extract(cells[8], '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER) AS quantity
    FROM file_lines
    WHERE ends_with(file_key, '.csv') AND trim(line, ' ') <> ''
)
