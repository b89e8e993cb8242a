-- The advice that names a table, with its three column lists as sorted sets.
SELECT * EXCLUDE (sets), sets[1] AS equality_set, sets[2] AS inequality_set, sets[3] AS included_set
FROM (SELECT *, list_transform([equality_columns, inequality_columns, included_columns], lambda names:
                    list_sort(list_distinct(regexp_extract_all(coalesce(names, ''), '\[([^\]]*)\]', 1)))) AS sets
      FROM index_advice WHERE table_path IS NOT NULL)
