WITH arrivals AS (
    SELECT DISTINCT *, date_trunc('week', received_at)::DATE AS week FROM shop_events
), sales AS (
    SELECT *, date_trunc('week', placed_at)::DATE AS week FROM purchases
), watched(column_name, week, number, text) AS (
    SELECT 'load_ms', week, load_ms::BIGINT, NULL::VARCHAR FROM arrivals
    UNION ALL SELECT 'event_type', week, NULL, event_type FROM arrivals
    UNION ALL SELECT 'client.platform', week, NULL, client.platform FROM arrivals
    UNION ALL SELECT 'client.version', week, NULL, client.version FROM arrivals
    UNION ALL SELECT 'client.country', week, NULL, client.country FROM arrivals
    UNION ALL SELECT 'total_cents', week, total_cents, NULL FROM sales
    UNION ALL SELECT 'channel', week, NULL, channel FROM sales
    UNION ALL SELECT 'ship_country', week, NULL, ship_country FROM sales
), counts AS (
    SELECT column_name, week_start, number, text, number IS NULL AND text IS NULL AS is_null,
           count(*) FILTER (week = week_start) AS own, count(*) FILTER (week < week_start) AS base
    FROM (SELECT DISTINCT column_name, week AS week_start FROM watched)
    JOIN watched USING (column_name)
    WHERE week BETWEEN week_start - 28 AND week_start
    GROUP BY ALL
), gaps AS (
    SELECT *, own / nullif(sum(own) OVER side, 0) - base / nullif(sum(base) OVER side, 0) AS gap
    FROM counts
    WINDOW side AS (PARTITION BY column_name, week_start, is_null)
), running AS (
    SELECT *,
           sum(gap) OVER (PARTITION BY column_name, week_start, is_null ORDER BY number) AS so_far
    FROM gaps
)
SELECT column_name, week_start, sum(own)::BIGINT AS n_rows, sum(base)::BIGINT AS n_baseline,
       sum(if(is_null, own, 0)) / sum(own) AS null_share,
       sum(if(is_null, base, 0)) / sum(base) AS baseline_null_share,
       coalesce(max(abs(so_far)) FILTER (number IS NOT NULL),
                sum(abs(gap)) FILTER (text IS NOT NULL) / 2) AS distance
FROM running
GROUP BY column_name, week_start
HAVING sum(base) > 0
