SELECT
  (SELECT count(DISTINCT CAST(record_time AS DATE)) FROM equipment_reading
    WHERE CAST(record_time AS DATE) BETWEEN DATE '2026-10-11' AND DATE '2026-10-14') AS days_wtd,
  (SELECT count(DISTINCT CAST(record_time AS DATE)) FROM equipment_reading
    WHERE CAST(record_time AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-14') AS days_mtd,
  (SELECT count(DISTINCT CAST(record_time AS DATE)) FROM equipment_reading
    WHERE CAST(record_time AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-31') AS days_in_month,
  (SELECT count(DISTINCT CAST(record_time AS DATE)) FROM equipment_reading
    WHERE CAST(record_time AS DATE) BETWEEN DATE '2026-07-16' AND DATE '2026-10-14') AS days_trailing
