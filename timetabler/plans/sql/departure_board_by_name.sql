-- Board by exact stop name for routes 20 and 20א on Saturday 2026-08-22; no deduplication.
SELECT r.route_short_name, st.departure_time, s.stop_name, t.direction_id
FROM stop_times st
JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id
JOIN routes r ON r.route_id = t.route_id
WHERE s.stop_name IN ('ת. מרכזית טבטש בצ', 'שר/סחגאנ')
  AND r.route_short_name IN ('20', '20א')
  AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
ORDER BY st.departure_time NULLS LAST, s.stop_name NULLS LAST, r.route_short_name NULLS LAST, t.direction_id NULLS LAST
