-- uses: counted_lines
SELECT sku, p.cost_price::DOUBLE AS catalog_cost, count(*) AS line_count,
    count(*) FILTER (l.cost_price IS NULL) AS uncosted_lines,
    count(*) FILTER (l.cost_price <> p.cost_price) AS differing_lines,
    coalesce(sum(line_cogs), 0)::DOUBLE AS booked_cogs,
    sum(p.cost_price * coalesce(quantity, 0))::DOUBLE AS catalog_cogs,
    sum(p.cost_price * coalesce(quantity, 0) - coalesce(line_cogs, 0))::DOUBLE AS cogs_gap
FROM counted_lines l JOIN first_products p USING (sku)
GROUP BY sku, p.cost_price
