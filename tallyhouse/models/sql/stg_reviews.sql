SELECT review_id, order_id,
       TRY_CAST(regexp_extract(review_score, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
           AS review_score,
       review_comment_title, review_comment_message,
       TRY_CAST(regexp_extract(COLUMNS(['review_creation_date', 'review_answer_timestamp']),
           '^[\s\v]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[\s\v]*$', 1)
           AS TIMESTAMP)
FROM raw_order_reviews
