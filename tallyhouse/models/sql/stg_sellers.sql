SELECT seller_id, left(seller_zip_code_prefix, 5) AS seller_zip_code_prefix,
       seller_city, left(seller_state, 2) AS seller_state
FROM raw_sellers
