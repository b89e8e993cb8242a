-- The documents of the template folder, each with the instance keyword in its name.
SELECT template_id, file_name, file_name[:-6] AS stem,
       list_filter(string_split(stem, '_'), lambda piece: piece LIKE 'INS%')[1] AS keyword
FROM template_files WHERE lower(file_name) LIKE '%.docx' AND file_name NOT LIKE '~$%'
