-- uses: fingerprinted_statements
WITH plans AS (
    SELECT instance_name, server_name, database_name, query_text, creation_time, fingerprint,
           max(total_worker_time) AS plan_time
    FROM fingerprinted_statements WHERE total_worker_time IS NOT NULL GROUP BY ALL
)
SELECT instance_name, row_number() OVER (PARTITION BY instance_name ORDER BY sum(plan_time) DESC, fingerprint) AS cost_rank,
       fingerprint, sum(plan_time)::BIGINT AS worker_time, count(*) AS n_plans, count(DISTINCT server_name) AS n_servers
FROM plans GROUP BY instance_name, fingerprint QUALIFY cost_rank <= 10
