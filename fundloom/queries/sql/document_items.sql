SELECT response_id, fetched_at, scheme_code, item_no::INT AS item_no,
       day_first_date(item.date) AS date, number(item.nav) AS nav
FROM (
    SELECT response_id, fetched_at, scheme_code, unnest(items) AS item, unnest(range(len(items))) AS item_no
    FROM (
        SELECT *, from_json(document -> '$.data', '[{"date": "VARCHAR", "nav": "VARCHAR"}]') AS items
        FROM judged_responses
        WHERE endpoint = 'nav' AND problem IS NULL
    )
)
