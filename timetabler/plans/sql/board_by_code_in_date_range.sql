-- Flagship board with services also valid on 2026-08-22.
WITH chosen_trips AS (
  SELECT t.trip_id, r.route_short_name, t.direction_id
  FROM trips t JOIN routes r ON r.route_id = t.route_id
  WHERE r.route_short_name IN ('60', '71')
    AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1
      AND try_strptime(start_date, '%Y%m%d')::DATE <= DATE '2026-08-22'
      AND DATE '2026-08-22' <= try_strptime(end_date, '%Y%m%d')::DATE)),
calls AS (
  SELECT st.trip_id, st.stop_id, st.departure_time, s.stop_name
  FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
  WHERE s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048'))
SELECT route_short_name, departure_time, stop_name, min(direction_id) AS direction_id
FROM calls JOIN chosen_trips USING (trip_id)
GROUP BY route_short_name, departure_time, stop_id, stop_name
ORDER BY departure_time NULLS LAST, route_short_name NULLS LAST, stop_name NULLS LAST, direction_id NULLS LAST
