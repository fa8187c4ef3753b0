-- uses: feedstock_volumes
WITH tons AS (
    SELECT site_name, CAST(date_trunc('week', record_date) AS DATE) AS week_start, sum(value) AS tons
    FROM feedstock_volumes WHERE metric = 'Feedstock Reception (Tons)' GROUP BY ALL
), gas AS (
    SELECT site_name, CAST(date_trunc('week', record_time) AS DATE) AS week_start,
           sum(unit_value) FILTER (WHERE trim(equipment_group) = 'Gas to CHP') AS chp,
           sum(unit_value) FILTER (WHERE trim(equipment_group) = 'Gas to Flare') AS flare
    FROM equipment_reading WHERE trim(equipment_group) IN ('Gas to CHP', 'Gas to Flare') GROUP BY ALL
), both_sides AS (
    SELECT coalesce(t.site_name, g.site_name) AS site_name, coalesce(t.week_start, g.week_start) AS week_start, tons, chp, flare,
           CASE WHEN chp IS NOT NULL OR flare IS NOT NULL THEN coalesce(chp, 0) + coalesce(flare, 0) END AS total
    FROM tons t FULL JOIN gas g ON g.site_name = t.site_name AND g.week_start = t.week_start
)
SELECT site_name, week_start, tons, chp AS gas_to_chp, flare AS gas_to_flare, total AS gas_total,
       CASE WHEN tons = 0 AND total IS NOT NULL THEN 0 ELSE CAST(total AS DOUBLE) / CAST(tons AS DOUBLE) END AS gas_per_ton,
       CASE WHEN total = 0 THEN 0 ELSE CAST(coalesce(flare, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS flare_share
FROM both_sides
