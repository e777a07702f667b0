WITH RECURSIVE families AS (
    SELECT offer_id, if(parent_offer_id IS NULL, 'rooted', 'orphaned') AS lineage, offer_id AS root_offer_id, 0 AS depth
    FROM offers
    WHERE parent_offer_id IS NULL OR parent_offer_id NOT IN (SELECT offer_id FROM offers)
    UNION ALL
    SELECT o.offer_id, f.lineage, f.root_offer_id, f.depth + 1
    FROM families f JOIN offers o ON o.parent_offer_id = f.offer_id
)
SELECT offer_id, coalesce(lineage, 'circular') AS lineage, root_offer_id, depth,
    nullif(count(root_offer_id) OVER (PARTITION BY root_offer_id), 0) AS family_size
FROM offers LEFT JOIN families USING (offer_id)
