SELECT table_name, row_id, row_no, list(column_value ORDER BY column_name) AS cells FROM file_cells GROUP BY ALL
