-- Network-wide departures per route name, time and stop.
SELECT r.route_short_name, st.departure_time, st.stop_id, min(t.direction_id) AS direction_id, count(*) AS candidates
FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
GROUP BY r.route_short_name, st.departure_time, st.stop_id
