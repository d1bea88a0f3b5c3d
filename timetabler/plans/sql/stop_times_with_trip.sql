-- Stop times paired with the trips rows of routes 60 and 71.
SELECT st.trip_id, st.stop_sequence, st.stop_id, st.departure_time, t.route_id, t.service_id, t.direction_id
FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id
WHERE t.route_id IN (SELECT route_id FROM routes WHERE route_short_name IN ('60', '71'))
