-- uses: feedstock_volumes
SELECT metric, site_name, CAST(date_trunc('week', record_date) AS DATE) AS week_start,
       CAST(sum(value) AS DECIMAL(18,2)) AS value, count(DISTINCT record_date) AS days
FROM feedstock_volumes GROUP BY 1, 2, 3
