-- uses: checked_exports, required_sections
WITH arrivals AS (
    SELECT instance_name, section, min(modified_at) AS arrived_at
    FROM checked_exports SEMI JOIN required_sections USING (section) WHERE reason IS NULL GROUP BY ALL
), instances AS (
    SELECT instance_name, first_file_at, list(section) AS present, max(arrived_at) AS last_arrival,
           coalesce((SELECT list(r.section ORDER BY r.section) FROM required_sections AS r), []) AS required
    FROM (SELECT instance_name, min(modified_at) AS first_file_at FROM exports GROUP BY ALL)
    LEFT JOIN arrivals USING (instance_name) GROUP BY 1, 2
)
SELECT instance_name, first_file_at, list_filter(required, lambda name: NOT list_contains(present, name)) AS waiting_for,
       if(len(waiting_for) = 0, last_arrival, NULL) AS ready_at
FROM instances
