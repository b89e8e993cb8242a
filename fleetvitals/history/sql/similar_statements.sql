-- uses: fingerprinted_statements
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY fingerprint) AS size
    FROM (SELECT DISTINCT fingerprint, unnest(regexp_extract_all(fingerprint, '\w+')) AS word FROM fingerprinted_statements)
)
SELECT a.fingerprint AS fingerprint_a, b.fingerprint AS fingerprint_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words AS a JOIN words AS b ON a.word = b.word AND a.fingerprint < b.fingerprint
GROUP BY a.fingerprint, b.fingerprint, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
