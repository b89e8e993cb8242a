-- uses: flipped_columns
SELECT workbook_id, spec_id, row_no, texts[1] AS heading,
       CASE WHEN heading = 'nan' THEN 'null' WHEN contains(lower(heading), 'nan') THEN 'contains_nan'
            WHEN NOT {has_text: heading} THEN 'blank' END AS reason
FROM flipped_columns WHERE reason IS NOT NULL
