-- Groups the flagship board collapsed, with candidate and direction counts.
SELECT r.route_short_name, st.departure_time, st.stop_id, count(*) AS copies, count(DISTINCT t.direction_id) AS directions
FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
WHERE s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048') AND r.route_short_name IN ('60', '71')
  AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
GROUP BY r.route_short_name, st.departure_time, st.stop_id HAVING count(*) > 1
