SELECT site_name, trim(equipment_group) AS equipment_group, equipment_code, CAST(record_time AS DATE) AS record_date,
       count(*) AS readings, CAST(sum(unit_value) AS DECIMAL(18,2)) AS value_total,
       CAST(min(unit_value) AS DECIMAL(18,2)) AS value_min, CAST(max(unit_value) AS DECIMAL(18,2)) AS value_max
FROM equipment_reading GROUP BY 1, 2, 3, 4
