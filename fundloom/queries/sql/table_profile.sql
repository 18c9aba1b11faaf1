SELECT table_name, count(row_id) AS row_count, column_count, count(row_id) - count(DISTINCT cells) AS duplicate_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT table_name, count(*)::INT AS column_count FROM file_columns GROUP BY ALL)
LEFT JOIN file_rows_as_read USING (table_name)
GROUP BY table_name, column_count
