SELECT *,
       CASE WHEN order_approved_at <= order_delivered_customer_date
            THEN date_diff('microsecond', order_approved_at, order_delivered_customer_date)
                 / 1e6 / 86400 END AS delivery_days
FROM stg_orders
