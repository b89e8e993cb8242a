-- Five hex digits of the SHA-1 make four base32 digits.
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(sha1(payload), 1 + digit // 4 * 5, 5))::INTEGER >> (15 - digit % 4 * 5)) & 31)]
           FOR digit IN range(32)], '') AS payload_digest,
       if(turn = 1, 'response', 'revisit') AS record_type, if(turn > 1, first_page, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, row_number() OVER copies AS turn, first(page_id) OVER copies AS first_page
      FROM pages
      WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
