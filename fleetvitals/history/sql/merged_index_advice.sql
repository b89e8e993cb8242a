-- uses: advised_indexes
WITH candidates AS (
    SELECT server_name, table_path, equality_set, inequality_set, flatten(list(included_set)) AS included,
           row_number() OVER (ORDER BY server_name, table_path, equality_set, inequality_set) AS id
    FROM advised_indexes WHERE len(equality_set) + len(inequality_set) > 0 GROUP BY 1, 2, 3, 4
), covers AS (
    SELECT b.id, a.id AS covered_id, a.included AS covered_included
    FROM candidates AS a JOIN candidates AS b USING (server_name, table_path)
    WHERE a.id <> b.id AND len(a.inequality_set) = 0 AND list_has_all(b.equality_set, a.equality_set)
)
SELECT server_name, table_path, equality_set, inequality_set,
       list_filter(list_sort(list_distinct(included || coalesce(taken_over, []))),
                   lambda name: NOT list_contains(equality_set || inequality_set, name)) AS included_set,
       coalesce(n, 0) AS n_covered
FROM candidates
LEFT JOIN (SELECT id, count(*) AS n, flatten(list(covered_included)) AS taken_over FROM covers GROUP BY id) USING (id)
WHERE id NOT IN (SELECT covered_id FROM covers)
