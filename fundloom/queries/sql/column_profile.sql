SELECT table_name, column_name,
       CASE count(column_value) WHEN 0 THEN 'empty' WHEN count(number(column_value)) THEN 'number' ELSE 'text' END
           AS inferred_type,
       count(row_id) AS row_count, count(row_id) - count(column_value) AS null_count,
       count(DISTINCT column_value) AS distinct_count, count(number(column_value)) AS numeric_count
FROM file_columns LEFT JOIN file_cells USING (table_name, column_name)
GROUP BY table_name, column_name
