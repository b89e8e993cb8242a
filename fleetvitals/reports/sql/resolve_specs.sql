-- uses: selections
SELECT workbook_id, spec_id, status,
       if(status = 'ok', list_transform(places, lambda place: header[place]), NULL) AS column_names,
       if(status = 'ok', n_rows, NULL) AS n_rows
FROM selections
