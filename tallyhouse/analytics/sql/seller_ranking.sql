WITH sales AS (
    SELECT seller_sk, coalesce(sum(price), 0)::DECIMAL(28, 2) AS gmv,
           count(DISTINCT order_id) AS total_orders
    FROM fct_order_items
    GROUP BY ALL
), scores AS (
    SELECT seller_sk, count(*) AS reviews, sum(review_score)::DOUBLE / count(*) AS avg_review_score
    FROM (SELECT DISTINCT seller_sk, order_id FROM fct_order_items)
    JOIN stg_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT seller_id, gmv, total_orders, coalesce(reviews, 0) AS reviews, avg_review_score,
       rank() OVER (ORDER BY gmv DESC) AS gmv_rank,
       CASE WHEN avg_review_score IS NOT NULL
            THEN rank() OVER (ORDER BY avg_review_score DESC NULLS LAST) END AS score_rank
FROM sales
JOIN (SELECT DISTINCT seller_sk, seller_id FROM dim_sellers) USING (seller_sk)
LEFT JOIN scores USING (seller_sk)
