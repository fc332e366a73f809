WITH names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS place
    FROM (SELECT ['event_id', 'device_id', 'account_id', 'product_id', 'load_ms', 'event_type',
                  'url', 'props', 'client.platform', 'client.version', 'client.country'] AS list)
), cells AS (
    SELECT unnest(list) AS cell, generate_subscripts(list, 1) AS place
    FROM (SELECT [event_id::TEXT, device_id::TEXT, account_id::TEXT, product_id::TEXT,
                  load_ms::TEXT, event_type, url, props,
                  client.platform, client.version, client.country] AS list
          FROM shop_events)
), counts AS (
    SELECT place, cell, count(*) AS n,
           if(place <= 5, try_cast(cell AS BIGINT), length(cell)) AS measure
    FROM cells
    GROUP BY place, cell
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_nulls,
       count(cell) AS n_distinct,
       min(measure) AS min_value,
       max(measure) AS max_value,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM names LEFT JOIN counts USING (place)
GROUP BY column_name
