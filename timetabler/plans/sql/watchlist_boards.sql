-- The flagship board of every stored watchlist.
WITH lists AS (
  SELECT DISTINCT list_id, name AS route_short_name FROM (
    SELECT list_id, regexp_replace(split_part(line, '|', 1),
           '^[\s\x0b\x1c-\x1f\x{85}\pZ]+|[\s\x0b\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS name FROM watch_lines)
  WHERE name <> '')
SELECT l.list_id, r.route_short_name, st.departure_time, s.stop_name, min(t.direction_id) AS direction_id
FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
JOIN lists l ON l.route_short_name = r.route_short_name
WHERE s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048')
  AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
GROUP BY l.list_id, r.route_short_name, st.departure_time, st.stop_id, s.stop_name
