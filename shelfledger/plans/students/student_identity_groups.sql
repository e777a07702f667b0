WITH RECURSIVE details AS (
    SELECT id,
        translate(trim(COLUMNS(['name', 'birth', 'address']), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz')
    FROM students
),
links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other_id
    FROM details a JOIN details b USING (name, birth, address)
    WHERE a.id <> b.id AND '' NOT IN (name, birth, address)
),
reached AS (
    SELECT DISTINCT id AS origin, id
    FROM students
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM links WHERE other_id < id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id) WHERE other_id > origin
)
SELECT id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS id_count
FROM reached
GROUP BY id
