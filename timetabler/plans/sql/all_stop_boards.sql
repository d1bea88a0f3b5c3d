-- Deduplicated Saturday boards of every coded stop for all routes.
SELECT s.stop_code, r.route_short_name, st.departure_time, s.stop_name, min(t.direction_id) AS direction_id
FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
WHERE s.stop_code IS NOT NULL
  AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
GROUP BY s.stop_code, r.route_short_name, st.departure_time, st.stop_id, s.stop_name
