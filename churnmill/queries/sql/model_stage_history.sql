WITH changes AS (
    SELECT DISTINCT event_id, model_id, sent_at AS entered_at, event_name = 'MODEL_VERSION_CREATED' AS is_creation,
           CASE WHEN event_name = 'MODEL_VERSION_CREATED' THEN 'None' ELSE to_stage END AS stage
    FROM (${stream_validation_requests}) JOIN registry_events USING (event_id)
    WHERE model_id IS NOT NULL AND (event_name = 'MODEL_VERSION_CREATED' OR
          event_name = 'MODEL_VERSION_TRANSITIONED_STAGE' AND to_stage IN ('None', 'Staging', 'Production', 'Archived'))
), spells AS (
    SELECT event_id, model_id, stage, entered_at,
           lead(entered_at) OVER (PARTITION BY model_id ORDER BY entered_at, event_id) AS left_at,
           (epoch_us(entered_at) - min(epoch_us(entered_at)) FILTER (is_creation) OVER (PARTITION BY model_id)) / 1e6 AS age_s
    FROM changes
)
SELECT spells.*, count(DISTINCT prediction_id) AS n_predictions, count(DISTINCT customerid) AS n_customers
FROM spells LEFT JOIN prediction_log made
    ON made.model_id = spells.model_id AND scored_at >= entered_at AND scored_at < coalesce(left_at, 'infinity')
GROUP BY ALL
