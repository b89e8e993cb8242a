-- uses: sheet_data
SELECT workbook_id, pos,
       cells[1] AS database_name,
       cells[2] AS logical_name,
       {integer: cells[3]} AS file_no,
       cells[4] AS type_desc,
       cells[5] AS physical_name,
       {number: cells[6]} AS size_on_disk_mb,
       {integer: cells[7]} AS num_of_reads,
       {integer: cells[8]} AS num_of_writes,
       {integer: cells[9]} AS io_stall_read_ms,
       {integer: cells[10]} AS io_stall_write_ms,
       {number: cells[11]} AS stall_reads_pct,
       {number: cells[12]} AS stall_writes_pct,
       {integer: cells[13]} AS reads_and_writes,
       {number: cells[14]} AS mb_read,
       {number: cells[15]} AS mb_written,
       {number: cells[16]} AS reads_pct,
       {number: cells[17]} AS writes_pct,
       {number: cells[18]} AS read_bytes_pct,
       {number: cells[19]} AS written_bytes_pct
FROM sheet_data WHERE sheet_name = 'IO Stats By File' AND pos <= 50
