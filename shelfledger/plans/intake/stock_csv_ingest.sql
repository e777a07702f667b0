SELECT file_key, line_no, cells[1] AS area, cells[2] AS stockid, cells[3] AS sellmonth, cells[4] AS selldate,
    cells[5] AS kuanid, cells[6] AS color, cells[7] AS reasonbian, quantity AS numbian, cells[9] AS owner,
    cells[10] AS stocktype
FROM csv_lines
WHERE header_fields = 10 AND is_data
