WITH figures AS (
    SELECT unnest(['total_orders', 'gmv', 'total_freight_revenue', 'avg_ticket']) AS kpi,
           unnest([total_orders::DOUBLE, gmv::DOUBLE, total_freight_revenue::DOUBLE, avg_ticket])
               AS kpi_value
    FROM sales_kpis
)
SELECT kpi, 'not_null' AS check_kind, kpi_value, if(kpi_value IS NULL, 'fail', 'pass') AS status
FROM figures
UNION ALL
SELECT kpi, 'non_negative', kpi_value, if(kpi_value < 0, 'fail', 'pass')
FROM figures
WHERE kpi != 'total_orders'
