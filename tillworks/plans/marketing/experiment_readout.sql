WITH exposures AS (
    SELECT device_id, entry.name AS experiment, min(event_time) AS exposed_at,
           if(count(DISTINCT entry.arm) = 2, 'mixed', min(entry.arm)) AS arm
    FROM (SELECT device_id, event_time, unnest(experiments) AS entry FROM shop_events)
    WHERE entry.name IS NOT NULL AND entry.arm IN ('control', 'treatment')
    GROUP BY 1, 2
), outcomes AS (
    SELECT *, EXISTS (SELECT 1 FROM shop_events e
                      WHERE e.device_id = x.device_id AND event_type = 'purchase'
                        AND event_time >= exposed_at) AS bought
    FROM exposures x
), counts AS (
    SELECT experiment,
           count(*) FILTER (arm = 'mixed') AS n_mixed,
           count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           count(*) FILTER (arm = 'control' AND bought) AS control_buyers,
           count(*) FILTER (arm = 'treatment' AND bought) AS treatment_buyers,
           avg(bought::INT) FILTER (arm <> 'mixed') AS p
    FROM outcomes
    GROUP BY experiment
)
SELECT * EXCLUDE (p),
       CASE WHEN n_control > 0 AND n_treatment > 0 AND p > 0 AND p < 1
            THEN (treatment_buyers / n_treatment - control_buyers / n_control)
                 / sqrt(p * (1 - p) * (1 / n_control + 1 / n_treatment))
       END AS z_score
FROM counts
