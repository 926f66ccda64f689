SELECT md5(coalesce(product_id, '_dbt_utils_surrogate_key_null_')) AS product_sk,
       product_id, product_category_name, product_category_name_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM stg_products
LEFT JOIN stg_product_category USING (product_category_name)
