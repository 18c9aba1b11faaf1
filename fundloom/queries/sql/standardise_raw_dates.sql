WITH dated AS (
    SELECT 'nav_history' AS table_name, row_no, tidy(date) AS cell FROM nav_history
    UNION ALL
    SELECT 'fund_transactions', row_no, tidy(transaction_date) FROM fund_transactions
    UNION ALL
    SELECT 'nav_feed_lines', row_no, strip(f[6])
    FROM (SELECT row_no, string_split(line_text, ';') AS f FROM nav_feed_lines SEMI JOIN parse_nav_feed USING (row_no))
), readings AS (
    SELECT cell, min_by(moment::DATE, place) AS date, min_by(name, place) AS date_format,
           count(DISTINCT moment::DATE) > 1 AS is_ambiguous
    FROM (
        SELECT *, try_strptime(cell, '%Y-%m-%d') AS a, try_strptime(cell, '%Y-%m-%d %H:%M:%S') AS b,
               try_strptime(cell, '%Y/%m/%d') AS c, try_strptime(cell, '%d/%m/%Y') AS d,
               try_strptime(cell, '%m/%d/%Y') AS e, try_strptime(cell, '%d-%b-%Y') AS f
        FROM (SELECT DISTINCT cell FROM dated)
    ), LATERAL (VALUES
        (1, 'yyyy-MM-dd', a, strftime(a, '%Y-%m-%d')), (2, 'yyyy-MM-dd HH:mm:ss', b, strftime(b, '%Y-%m-%d %H:%M:%S')),
        (3, 'yyyy/MM/dd', c, strftime(c, '%Y/%m/%d')), (4, 'dd/MM/yyyy', d, strftime(d, '%d/%m/%Y')),
        (5, 'MM/dd/yyyy', e, strftime(e, '%m/%d/%Y')), (6, 'd-MMM-yyyy', f, strftime(f, '%d-%b-%Y')),
        (6, 'd-MMM-yyyy', f, strftime(f, '%-d-%b-%Y'))
    ) formats(place, name, moment, written)
    WHERE lower(written) = lower(cell) AND year(moment) BETWEEN 1678 AND 2261
    GROUP BY ALL
)
SELECT table_name, row_no, date, date_format, coalesce(is_ambiguous, false) AS is_ambiguous
FROM dated LEFT JOIN readings USING (cell)
