WITH matched AS (
    SELECT year(order_purchase_timestamp) AS purchase_year,
           (SELECT count(*) FROM stg_customers c WHERE c.customer_id = o.customer_id) AS customers,
           (SELECT count(customer_unique_id) FROM stg_customers c
            WHERE c.customer_id = o.customer_id) AS persons
    FROM stg_orders o
)
SELECT CASE WHEN customers = 0 THEN 'no_customer'
            WHEN persons = 0 THEN 'no_person'
            WHEN purchase_year IS NULL THEN 'no_purchase_time'
            WHEN purchase_year NOT BETWEEN 2016 AND 2018 THEN 'outside_calendar'
            WHEN persons > 1 THEN 'multiplied'
            ELSE 'kept' END AS outcome,
       count(*) AS staged_rows,
       sum(if(purchase_year BETWEEN 2016 AND 2018, persons, 0))::BIGINT AS mart_rows
FROM matched
GROUP BY outcome
