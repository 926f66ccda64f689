SELECT md5(coalesce(review_id, '_dbt_utils_surrogate_key_null_')) AS review_sk, *
FROM stg_reviews
