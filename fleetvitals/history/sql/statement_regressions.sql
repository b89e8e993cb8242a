-- uses: fingerprinted_statements
WITH costs AS (
    SELECT server_name, database_name, fingerprint, collected_at, min(avg_worker_time) AS cost
    FROM fingerprinted_statements WHERE avg_worker_time > 0 GROUP BY ALL
), compared AS (
    SELECT b.*, count(*) AS n_earlier, median(a.cost::DOUBLE) AS baseline
    FROM costs AS b JOIN costs AS a ON a.server_name = b.server_name AND a.fingerprint = b.fingerprint
         AND a.database_name IS NOT DISTINCT FROM b.database_name AND a.collected_at < b.collected_at
    GROUP BY ALL
)
SELECT *, cost / baseline AS slowdown FROM compared WHERE n_earlier >= 2 AND cost >= 2 * baseline
