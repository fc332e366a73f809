WITH exposures AS (
    SELECT device_id, entry.name AS experiment, min(event_time) AS exposed_at,
           min(entry.arm) = 'treatment' AS treated
    FROM (SELECT device_id, event_time, unnest(experiments) AS entry FROM shop_events)
    WHERE entry.name IS NOT NULL AND entry.arm IN ('control', 'treatment')
    GROUP BY 1, 2
    HAVING count(DISTINCT entry.arm) = 1
), spending AS (
    SELECT experiment, treated,
           coalesce(sum(total_cents) FILTER (placed_at < exposed_at), 0)::DOUBLE AS earlier,
           coalesce(sum(total_cents) FILTER (placed_at >= exposed_at), 0)::DOUBLE AS later
    FROM exposures x
    LEFT JOIN purchases p
        ON p.device_id = x.device_id AND status <> 'cancelled'
       AND placed_at >= exposed_at - INTERVAL 28 DAY AND placed_at < exposed_at + INTERVAL 28 DAY
    GROUP BY experiment, x.device_id, treated
), slopes AS (
    SELECT experiment, coalesce(covar_pop(earlier, later) / nullif(var_pop(earlier), 0), 0) AS slope
    FROM spending
    GROUP BY experiment
), adjusted AS (
    SELECT *, later - slope * earlier AS cents FROM spending JOIN slopes USING (experiment)
)
SELECT experiment,
       count(*) FILTER (NOT treated) AS n_control,
       count(*) FILTER (treated) AS n_treatment,
       (n_treatment - n_control) / sqrt(count(*)) AS split_z_score,
       avg(later) FILTER (NOT treated) AS control_cents,
       avg(later) FILTER (treated) - control_cents AS raw_lift_cents,
       avg(cents) FILTER (treated) - avg(cents) FILTER (NOT treated) AS lift_cents,
       sqrt(var_samp(cents) FILTER (treated) / n_treatment
            + var_samp(cents) FILTER (NOT treated) / n_control) AS standard_error
FROM adjusted
GROUP BY experiment
