SELECT area,
    count(*) AS movements,
    count(DISTINCT stockid) AS stores,
    count(DISTINCT typecolorid) AS products,
    sum(quantity)::BIGINT AS net_quantity,
    count(*) / sum(count(*)) OVER () AS movement_share
FROM matched_movements
GROUP BY area
