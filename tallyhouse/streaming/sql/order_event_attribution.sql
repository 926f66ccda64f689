WITH named AS (
    SELECT event_id, event_type, order_id,
           if(json_type(payload, 'seller_id') = 'VARCHAR', payload ->> 'seller_id', NULL) AS seller_id,
           if(json_type(payload, 'product_id') = 'VARCHAR', payload ->> 'product_id', NULL) AS product_id
    FROM first_valid_messages
)
SELECT named.*, seller_sk, product_sk
FROM named
LEFT JOIN (SELECT DISTINCT seller_id, seller_sk FROM dim_sellers) USING (seller_id)
LEFT JOIN (SELECT DISTINCT product_id, product_sk FROM dim_products) USING (product_id)
WHERE seller_id IS NOT NULL OR product_id IS NOT NULL
