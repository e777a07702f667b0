SELECT area, stockid, smalllei, typecolorid, move_day AS sell_day, isoyear(move_day)::INTEGER AS iso_year, weekofyear,
    quantity
FROM matched_movements
