-- uses: typed_rows
SELECT exported_on, count(*) AS row_count,
    count(*) FILTER (
        regexp_matches(created_at, '^[\t-\r\x85\pZ]*\d\d/\d\d/\d{4}[\t-\r\x85\pZ]+\d\d:\d\d')
    ) AS day_first_times,
    count(*) FILTER (unit_price LIKE '%฿%') AS currency_prices,
    count(*) - count(read_price) AS unreadable_prices,
    count(*) FILTER (read_price < 0) AS negative_prices
FROM typed_rows
GROUP BY exported_on
