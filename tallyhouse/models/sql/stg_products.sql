SELECT product_id,
       coalesce(product_category_name, 'produto_sem_nome') AS product_category_name,
       TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (product_id, product_category_name)),
           '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
FROM (
    SELECT * RENAME (product_name_lenght AS product_name_length,
                     product_description_lenght AS product_description_length)
    FROM raw_products
)
