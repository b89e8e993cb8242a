-- uses: advised_indexes
WITH collections AS (
    SELECT instance_name, server_name, table_path, equality_set, inequality_set, collected_at,
           max(index_advantage) AS advantage
    FROM advised_indexes WHERE index_advantage IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT * EXCLUDE (collected_at, advantage), count(*) AS n_collections, round(sum(advantage), 2) AS total_advantage
    FROM collections GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY instance_name ORDER BY total_advantage DESC) AS advice_rank
FROM totals QUALIFY advice_rank <= 50
