SELECT md5(coalesce(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_sk, *
FROM stg_sellers
