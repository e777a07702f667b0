SELECT grouping(split, department, sex)::INTEGER AS rolled_up, split, department, sex, count(id) AS cnt,
    count(DISTINCT id) AS distinct_ids
FROM student_cohorts
GROUP BY CUBE (split, department, sex)
HAVING count(*) > 0
