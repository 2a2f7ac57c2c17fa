-- Every raw order row with its price and time read, and whether it is the first of its line id.
WITH stripped AS (
    SELECT *,
        regexp_replace(regexp_replace(unit_price, '[฿,]', '', 'g'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS price_text,
        regexp_replace(created_at, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS time_text
    FROM order_transaction
), spelt AS (
    SELECT *,
        CASE
            WHEN regexp_matches(time_text, '^\d\d/\d\d/\d{4}[\t-\r\x85\pZ]+\d\d:\d\d')
                THEN regexp_replace(time_text, '(?s)^(\d\d)/(\d\d)/(\d{4})\D+(\d\d:\d\d).*', '\3-\2-\1 \4')
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
                THEN regexp_extract(time_text, '^.{10}([ T][\d:.]+)?')
        END AS iso_text,
        regexp_extract(time_text, '^(\d{4}[-/.]\d+[-/.]\d+|\d{8}|\w+ \w+,? \d{4})(?: (.+))?$', ['day', 'clock']) AS other
    FROM stripped
), parsed AS (
    SELECT * EXCLUDE (price_text, time_text, iso_text),
        CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(price_text AS DECIMAL(18,6)) END AS read_price,
        CASE
            WHEN iso_text[12:13] <> '24' AND iso_text[:4] <> '0000' THEN TRY_CAST(iso_text AS TIMESTAMP)
            WHEN iso_text IS NULL
                THEN try_strptime(other.day, ['%Y/%m/%d', '%Y-%m-%d', '%Y.%m.%d', '%Y%m%d', '%d %b %Y', '%B %d, %Y'])::DATE
                    + try_strptime(coalesce(nullif(other.clock, ''), '0:00'), ['%H:%M:%S', '%H:%M', '%I:%M %p'])::TIME
        END AS created_ts
    FROM spelt
)
SELECT *,
    coalesce(read_price, 0) AS unit_price_num,
    created_ts::DATE AS date,
    strftime(created_ts, '%Y-%m') AS year_month,
    coalesce(read_price, 0)::DECIMAL(20,6) * quantity AS line_gmv,
    cost_price::DECIMAL(20,2) * quantity AS line_cogs,
    ingest_seq = min(ingest_seq) OVER (PARTITION BY order_item_id) AS is_kept,
    coalesce(regexp_matches(promo_label, '[^\t-\r\x85\pZ]'), false) AS has_label
FROM parsed
