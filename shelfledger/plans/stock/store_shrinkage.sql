WITH stores AS (
    SELECT area, stockid, sum(if(reasonbian IN ('receipt', 'transfer_in'), quantity, 0))::BIGINT AS delivered,
        -sum(if(reasonbian = 'count', quantity, 0))::BIGINT AS missing,
        -sum(if(reasonbian = 'damage', quantity, 0))::BIGINT AS damaged
    FROM readable_movements
    WHERE area IS NOT NULL AND stockid IS NOT NULL AND reasonbian IN ('receipt', 'transfer_in', 'count', 'damage')
    GROUP BY area, stockid
)
SELECT *, CASE WHEN delivered > 0 THEN (missing + damaged) / delivered END AS loss_rate,
    (
        SELECT CASE WHEN sum(p.delivered) > 0 THEN sum(p.missing + p.damaged) / sum(p.delivered) END
        FROM stores p
        WHERE p.area = s.area AND p.stockid <> s.stockid
    ) AS peer_loss_rate
FROM stores s
