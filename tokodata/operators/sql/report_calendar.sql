-- Date dimension over the order history.
WITH d AS (SELECT CAST(unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM shop_orders),
m(n, name) AS (VALUES (1, 'Januari'), (2, 'Februari'), (3, 'Maret'), (4, 'April'), (5, 'Mei'), (6, 'Juni'),
  (7, 'Juli'), (8, 'Agustus'), (9, 'September'), (10, 'Oktober'), (11, 'November'), (12, 'Desember')),
w AS (SELECT day, CAST(weekofyear(day) AS INTEGER) AS week, CAST(year(day) AS INTEGER) AS year FROM d)
SELECT w.day, week, year,
  CAST(date_trunc('week', make_date(year, 1, 1)) AS DATE) + 7 * (week - 1) AS week_start,
  CAST(date_trunc('week', make_date(year, 1, 1)) AS DATE) + 7 * (week - 1) + 6 AS week_end,
  CAST(date_trunc('week', w.day) AS DATE) AS iso_week_start,
  CAST(date_trunc('month', w.day) AS DATE) AS month_start, last_day(w.day) AS month_end,
  make_date(year, 1, 1) AS year_start, 'Minggu Ke-' || week AS week_label,
  'Bulan ' || m.name || ' ' || year AS month_label, 'Tahun ' || year AS year_label
FROM w JOIN m ON m.n = month(w.day)
