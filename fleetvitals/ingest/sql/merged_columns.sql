-- The columns of each instance's section, in first-seen order.
-- uses: checked_exports
SELECT instance_name, section, list_filter(seen, lambda name, i: list_position(seen, name) = i) AS names
FROM (SELECT instance_name, section, flatten(list(header ORDER BY file_name)) AS seen
      FROM checked_exports WHERE reason IS NULL GROUP BY ALL)
