-- Distinct trips per route and weekday.
WITH days AS (
  SELECT service_id, 0 AS day_index FROM calendar WHERE sunday = 1 UNION ALL
  SELECT service_id, 1 FROM calendar WHERE monday = 1 UNION ALL
  SELECT service_id, 2 FROM calendar WHERE tuesday = 1 UNION ALL
  SELECT service_id, 3 FROM calendar WHERE wednesday = 1 UNION ALL
  SELECT service_id, 4 FROM calendar WHERE thursday = 1 UNION ALL
  SELECT service_id, 5 FROM calendar WHERE friday = 1 UNION ALL
  SELECT service_id, 6 FROM calendar WHERE saturday = 1)
SELECT r.route_id, r.route_short_name, d.day_index, count(DISTINCT t.trip_id) AS trips
FROM trips t JOIN routes r ON r.route_id = t.route_id JOIN days d ON d.service_id = t.service_id
GROUP BY ALL
