SELECT DISTINCT ON (customer_unique_id)
       md5(coalesce(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS customer_sk,
       * EXCLUDE (customer_id)
FROM stg_customers
ORDER BY customer_id NULLS LAST, customer_zip_code_prefix NULLS LAST,
         customer_city NULLS LAST, customer_state NULLS LAST
