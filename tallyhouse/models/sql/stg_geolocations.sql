SELECT left(geolocation_zip_code_prefix, 5) AS geolocation_zip_code_prefix,
       nullif(nullif(TRY_CAST(regexp_extract(COLUMNS(['geolocation_lat', 'geolocation_lng']),
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE),
           'inf'::DOUBLE), '-inf'::DOUBLE),
       geolocation_city, geolocation_state
FROM raw_geolocation
