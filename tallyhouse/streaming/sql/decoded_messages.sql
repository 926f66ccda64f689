WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN payload END AS object
    FROM order_event_topic
), fields AS (
    SELECT *,
           lower(regexp_extract(object ->> 'event_id',
                 '^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$')) AS event_id,
           object ->> 'event_type' AS event_type,
           object ->> 'order_id' AS order_id,
           object ->> 'customer_id' AS customer_id,
           CASE WHEN json_type(object, 'total_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(object ->> 'total_value' AS DECIMAL(18, 2)) END AS total_value,
           TRY_CAST(regexp_extract(object ->> 'event_timestamp',
                    '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)Z?$', 1)
                    AS TIMESTAMP) AS event_timestamp
    FROM objects
)
SELECT * EXCLUDE (object),
       CASE WHEN object IS NULL THEN 'not_json_object'
            WHEN NOT list_has_all(json_keys(object), ['event_id', 'event_type', 'order_id',
                     'customer_id', 'total_value', 'event_timestamp']) THEN 'missing_field'
            WHEN coalesce(event_id, '') = '' THEN 'bad_event_id'
            WHEN total_value IS NULL AND json_type(object, 'total_value') != 'NULL'
                THEN 'bad_total_value'
            WHEN event_timestamp IS NULL AND json_type(object, 'event_timestamp') != 'NULL'
                THEN 'bad_event_timestamp'
            WHEN NOT list_has_all(['VARCHAR', 'NULL'], [json_type(object, 'event_type'),
                     json_type(object, 'order_id'), json_type(object, 'customer_id')])
                THEN 'bad_text_field' END AS reason
FROM fields
