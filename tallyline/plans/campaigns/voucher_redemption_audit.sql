-- uses: clean_vouchers
WITH spelt AS (
    SELECT *, regexp_replace(regexp_replace(redeemed_at, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        '(?s)^(\d\d)/(\d\d)/(\d{4})[\t-\r\x85\pZ]+(\d\d:\d\d).*', '\3-\2-\1 \4') AS iso_text
    FROM clean_vouchers
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(iso_text,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
        THEN TRY_CAST(iso_text[:10] AS DATE) END AS redeemed_on
    FROM spelt
)
SELECT ingest_seq, voucher_id, order_id,
    NOT EXISTS (FROM kept_lines l WHERE l.order_id = v.order_id) AS unknown_order,
    orphan_voucher,
    EXISTS (FROM voucher_usage e WHERE e.order_id = v.order_id AND e.ingest_seq < v.ingest_seq) AS is_stacked,
    customer_id IS NOT NULL AND EXISTS (FROM kept_lines l WHERE l.order_id = v.order_id)
        AND NOT EXISTS (FROM kept_lines l WHERE l.order_id = v.order_id AND l.customer_id = v.customer_id)
            AS other_customer,
    redeemed_on IS NOT NULL AND EXISTS (FROM promo_periods p WHERE p.voucher_id = v.voucher_id)
        AND NOT EXISTS (
            FROM promo_periods p WHERE p.voucher_id = v.voucher_id AND redeemed_on BETWEEN start_date AND end_date
        ) AS out_of_period
FROM dated v
