-- uses: dependencies
WITH RECURSIVE reach (workbook_id, hops, source_id) USING KEY (workbook_id) AS (
    SELECT DISTINCT workbook_id, 0::BIGINT, workbook_id
    FROM sheet_data WHERE sheet_name = 'Volume Info' AND {number: {column: 'Space Free %'}} < 10
    UNION ALL
    SELECT dependent, min(hops) + 1, min(source_id)
    FROM reach JOIN dependencies ON provider = workbook_id
    WHERE dependent NOT IN (SELECT workbook_id FROM recurring.reach)
    GROUP BY dependent
)
SELECT * FROM reach
