-- Six metrics as separate filtered aggregates, then totals over their union.
WITH r AS (SELECT *, CAST(record_time AS DATE) AS d FROM equipment_reading),
liquid AS (
    SELECT 'Liquid Waste Volume Received (T)' AS metric, site_name, d,
           CASE WHEN count(*) FILTER (WHERE equipment_group = 'Feedstock Reception Liquid Volume') > 0
                     AND count(unit_value) FILTER (WHERE equipment_group = 'Feedstock Reception Liquid Volume') = 0 THEN NULL
                WHEN count(*) FILTER (WHERE equipment_group = 'Manure Volume') > 0
                     AND count(unit_value) FILTER (WHERE equipment_group = 'Manure Volume') = 0 THEN NULL
                ELSE coalesce(sum(unit_value) FILTER (WHERE equipment_group = 'Feedstock Reception Liquid Volume'), 0)
                   - coalesce(sum(unit_value) FILTER (WHERE equipment_group = 'Manure Volume'), 0) END AS value
    FROM r WHERE equipment_group IN ('Feedstock Reception Liquid Volume', 'Manure Volume') GROUP BY 1, 2, 3
),
metrics AS (
    SELECT * FROM liquid
    UNION ALL SELECT 'FOG Waste Volume Received (T)', site_name, d, sum(unit_value) FROM r
      WHERE equipment_group = 'Feedstock Reception FOG' GROUP BY 1, 2, 3
    UNION ALL SELECT 'Solid Waste Volume Received (T)', site_name, d, sum(unit_value) FROM r
      WHERE equipment_group = 'Feedstock Reception Solid' GROUP BY 1, 2, 3
    UNION ALL SELECT 'SSO Waste Volume Received (T)', site_name, d, sum(unit_value) FROM r
      WHERE conversion_column = 'SSO_VALUE' GROUP BY 1, 2, 3
    UNION ALL SELECT 'Packaged Waste Volume Received (T)', site_name, d, sum(unit_value) FROM r
      WHERE conversion_column = 'PACKAGED_VALUE' GROUP BY 1, 2, 3
    UNION ALL SELECT 'Manure Volume Received (T)', site_name, d, sum(unit_value) FROM r
      WHERE equipment_group = 'Feedstock Reception Manure' GROUP BY 1, 2, 3
)
SELECT metric, site_name, d AS record_date, CAST(value AS DECIMAL(18,2)) AS value FROM metrics
UNION ALL
SELECT 'Feedstock Reception (Tons)', site_name, d, CAST(sum(value) AS DECIMAL(18,2)) FROM metrics GROUP BY 2, 3
UNION ALL
SELECT 'Feedstock Reception (Gallons)', site_name, d, CAST(sum(value) * 240 AS DECIMAL(18,2)) FROM metrics GROUP BY 2, 3
