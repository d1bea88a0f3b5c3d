-- Route names and route count serving each stop id.
WITH served AS (SELECT DISTINCT st.stop_id, t.route_id FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id)
SELECT s.stop_id, coalesce(list_sort(list(DISTINCT r.route_short_name) FILTER (WHERE r.route_short_name IS NOT NULL)), []) AS route_short_names,
  count(DISTINCT s.route_id) AS routes
FROM served s JOIN routes r ON r.route_id = s.route_id GROUP BY s.stop_id
