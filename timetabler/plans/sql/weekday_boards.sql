-- The flagship board for each weekday.
WITH days AS (
  SELECT service_id, 0 AS day_index FROM calendar WHERE sunday = 1 UNION ALL
  SELECT service_id, 1 FROM calendar WHERE monday = 1 UNION ALL
  SELECT service_id, 2 FROM calendar WHERE tuesday = 1 UNION ALL
  SELECT service_id, 3 FROM calendar WHERE wednesday = 1 UNION ALL
  SELECT service_id, 4 FROM calendar WHERE thursday = 1 UNION ALL
  SELECT service_id, 5 FROM calendar WHERE friday = 1 UNION ALL
  SELECT service_id, 6 FROM calendar WHERE saturday = 1)
SELECT d.day_index, r.route_short_name, st.departure_time, s.stop_name, min(t.direction_id) AS direction_id
FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
JOIN days d ON d.service_id = t.service_id
WHERE s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048') AND r.route_short_name IN ('60', '71')
GROUP BY d.day_index, r.route_short_name, st.departure_time, st.stop_id, s.stop_name
