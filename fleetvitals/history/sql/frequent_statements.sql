-- uses: fingerprinted_statements
SELECT fingerprint, count(*) AS approx_rows, count(DISTINCT server_name) AS approx_servers,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM fingerprinted_statements GROUP BY fingerprint QUALIFY 200 * approx_rows >= total_rows
