-- The exports among all files, each with the section that its name implies.
WITH named AS (
    SELECT file_id, folder AS instance_name, file_name, modified_at, file_bytes,
           file_name[:-5] AS stem,
           list_filter(list_transform(string_split(stem, '-'), lambda p: {strip: p}), lambda p: p <> '') AS parts
    FROM export_files
    WHERE folder <> '' AND NOT contains(folder, '/') AND file_name LIKE '%.csv' AND file_name NOT LIKE '.%'
), chosen AS (
    SELECT *,
           list_filter(parts, lambda p: regexp_matches(p, '[A-Za-z]'))[-1] AS lettered,
           CASE WHEN len(parts) = 0 THEN stem
                WHEN regexp_full_match(parts[-1], '\p{Nd}{6,}') THEN coalesce(parts[-2], parts[-1])
                ELSE coalesce(lettered, parts[-1]) END AS choice
    FROM named
)
SELECT file_id, instance_name, file_name, modified_at, file_bytes,
       left(if(regexp_full_match(choice, '\p{Nd}+'), coalesce(lettered, choice), choice), 31) AS section
FROM chosen
