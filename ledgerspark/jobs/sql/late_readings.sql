WITH r AS (SELECT *, CAST(record_time AS DATE) AS d,
                  loaded_at >= CAST(CAST(record_time AS DATE) + 2 AS TIMESTAMP) AS late
           FROM equipment_reading)
SELECT site_name, d AS record_date, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       CAST(max(date_diff('day', d, CAST(loaded_at AS DATE))) FILTER (WHERE late) AS INTEGER) AS max_delay_days,
       CAST(sum(unit_value) FILTER (WHERE late) AS DECIMAL(18,2)) AS late_value
FROM r GROUP BY 1, 2
