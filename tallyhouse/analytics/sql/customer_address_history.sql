WITH days AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           order_purchase_timestamp::DATE AS valid_from,
           [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM stg_orders JOIN stg_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id, valid_from
        ORDER BY order_purchase_timestamp DESC, customer_zip_code_prefix DESC NULLS LAST,
                 customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), moves AS (
    SELECT * FROM days
    QUALIFY address IS DISTINCT FROM
            lag(address) OVER (PARTITION BY customer_unique_id ORDER BY valid_from)
)
SELECT md5(customer_unique_id) AS customer_sk, * EXCLUDE (address),
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to
FROM moves
