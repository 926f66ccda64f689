WITH delivered AS (
    SELECT row_number() OVER () AS delivery, order_id, customer_state,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM int_orders
    JOIN dim_customers USING (customer_unique_id)
    WHERE is_late IS NOT NULL
)
SELECT customer_state, is_late, count(DISTINCT delivery) AS deliveries,
       count(review_score) AS reviews, avg(review_score) AS avg_review_score
FROM delivered d
LEFT JOIN stg_reviews r ON r.order_id = d.order_id AND review_score BETWEEN 1 AND 5
GROUP BY ALL
