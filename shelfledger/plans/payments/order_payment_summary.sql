SELECT order_unique_id, count(*) AS line_count, sum(amount)::DOUBLE AS amount, count(DISTINCT tender_openid) AS payers,
    string_agg(DISTINCT tender_dept_name, '+' ORDER BY tender_dept_name) AS methods,
    first(tender_dept_name ORDER BY abs(amount) DESC NULLS LAST, id) AS main_method
FROM latest_lines
WHERE order_unique_id IS NOT NULL
GROUP BY order_unique_id
