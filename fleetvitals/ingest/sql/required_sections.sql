SELECT DISTINCT sheet_name AS section FROM report_specs WHERE mapping_name = 'full' AND sheet_name IS NOT NULL
