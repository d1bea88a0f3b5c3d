-- Distinct HH:MM per route, stop and weekday for routes 60 and 71 at six stop codes.
WITH days AS (
  SELECT service_id, 0 AS day_index FROM calendar WHERE sunday = 1 UNION ALL
  SELECT service_id, 1 FROM calendar WHERE monday = 1 UNION ALL
  SELECT service_id, 2 FROM calendar WHERE tuesday = 1 UNION ALL
  SELECT service_id, 3 FROM calendar WHERE wednesday = 1 UNION ALL
  SELECT service_id, 4 FROM calendar WHERE thursday = 1 UNION ALL
  SELECT service_id, 5 FROM calendar WHERE friday = 1 UNION ALL
  SELECT service_id, 6 FROM calendar WHERE saturday = 1),
times AS (
  SELECT r.route_short_name, s.stop_code, s.stop_name, d.day_index,
         lpad(split_part(st.departure_time, ':', 1), 2, '0') || ':' || split_part(st.departure_time, ':', 2) AS hhmm
  FROM stop_times st
  JOIN stops s ON s.stop_id = st.stop_id
  JOIN trips t ON t.trip_id = st.trip_id
  JOIN routes r ON r.route_id = t.route_id
  JOIN days d ON d.service_id = t.service_id
  WHERE r.route_short_name IN ('60', '71') AND s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048')
    AND regexp_matches(st.departure_time, '^\d{1,2}:\d{2}:\d{2}$'))
SELECT route_short_name, stop_code, stop_name, day_index, list_sort(list(DISTINCT hhmm)) AS times
FROM times GROUP BY ALL
