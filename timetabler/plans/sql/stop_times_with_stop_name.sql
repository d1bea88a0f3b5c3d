-- Every stop time with its stop name, null for unknown stops.
SELECT st.trip_id, st.stop_sequence, st.stop_id, st.departure_time, s.stop_name
FROM stop_times st LEFT JOIN stops s ON s.stop_id = st.stop_id
