SELECT zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM stg_geolocations
)
WHERE zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
GROUP BY ALL
