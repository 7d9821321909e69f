WITH messages AS (
    SELECT DISTINCT event_id,
           CASE WHEN json_valid(event_message) AND ltrim(event_message) LIKE '{%' THEN event_message END AS message
    FROM registry_events
), parsed AS (
    SELECT event_id, message IS NOT NULL AS is_valid, message ->> 'event' AS event_name,
           message ->> 'model_name' AS model_name, message ->> 'version' AS version_text,
           message ->> 'to_stage' AS to_stage
    FROM messages
)
SELECT parsed.*, model_id,
       coalesce(parsed.model_name = 'churn'
                AND event_name IN ('TRANSITION_REQUEST_CREATED', 'MODEL_VERSION_TRANSITIONED_STAGE'), false) AS send_notice,
       coalesce(parsed.model_name = 'churn' AND event_name = 'TRANSITION_REQUEST_CREATED' AND model_id IS NOT NULL
                AND coalesce(to_stage, 'Staging') = 'Staging', false) AS run_validation
FROM parsed
LEFT JOIN model_versions v ON v.model_name = parsed.model_name AND v.model_version::VARCHAR = version_text
