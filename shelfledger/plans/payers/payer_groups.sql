WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.tender_openid AS payer, b.tender_openid AS partner
    FROM tenders a JOIN tenders b ON a.order_unique_id = b.order_unique_id AND a.tender_openid <> b.tender_openid
),
reached AS (
    SELECT DISTINCT tender_openid AS origin, tender_openid AS payer
    FROM tenders
    WHERE tender_openid IS NOT NULL AND tender_openid NOT IN (SELECT payer FROM links WHERE partner < payer)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (payer) WHERE partner > origin
)
SELECT payer AS tender_openid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY payer
