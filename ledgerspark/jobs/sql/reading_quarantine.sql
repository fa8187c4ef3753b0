WITH n AS (
    SELECT r.*, row_number() OVER (PARTITION BY reading_id, site_name, equipment_group, equipment_code, metric_type,
                                   conversion_column, record_time, unit_value, loaded_at) AS copy_no
    FROM equipment_reading r
)
SELECT reading_id, site_name, equipment_group,
       CASE WHEN unit_value IS NULL THEN 'null_value'
            WHEN equipment_code IS NULL THEN 'null_equipment'
            WHEN equipment_group <> trim(equipment_group) THEN 'untrimmed_group'
            WHEN unit_value < 0 THEN 'negative_value'
            WHEN copy_no > 1 THEN 'repeat' END AS reason
FROM n
