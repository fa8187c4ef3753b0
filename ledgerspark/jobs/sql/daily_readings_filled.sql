-- uses: daily_equipment_totals
-- A calendar per meter, with the nearest values before and after each day.
WITH v AS (
    SELECT site_name, equipment_group, equipment_code, record_date AS day, CAST(value_total AS DOUBLE) AS value
    FROM daily_equipment_totals WHERE equipment_code IS NOT NULL AND value_total IS NOT NULL
), days AS (
    SELECT site_name, equipment_group, equipment_code,
           CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM v GROUP BY site_name, equipment_group, equipment_code
), near AS (
    SELECT d.*, v.value, last_value(v.day IGNORE NULLS) OVER before AS d0, last_value(v.value IGNORE NULLS) OVER before AS v0,
           first_value(v.day IGNORE NULLS) OVER after AS d1, first_value(v.value IGNORE NULLS) OVER after AS v1
    FROM days d LEFT JOIN v USING (site_name, equipment_group, equipment_code, day)
    WINDOW before AS (PARTITION BY site_name, equipment_group, equipment_code ORDER BY day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY site_name, equipment_group, equipment_code ORDER BY day
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT site_name, equipment_group, equipment_code, day AS record_date,
       coalesce(value, v0 + (v1 - v0) * (day - d0) / (d1 - d0)) AS value,
       CASE WHEN value IS NULL THEN CAST(d1 - d0 - 1 AS INTEGER) ELSE 0 END AS gap_days
FROM near
