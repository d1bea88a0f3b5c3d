-- First and last departure per stop and route on Saturday.
WITH trips_on AS (SELECT DISTINCT trip_id, route_id FROM trips WHERE service_id IN (
    SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)),
calls AS (SELECT st.stop_id, t.route_id, st.trip_id, st.stop_sequence,
    CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60
    + CAST(split_part(departure_time, ':', 3) AS INT) AS s
  FROM stop_times st JOIN trips_on t ON t.trip_id = st.trip_id
  WHERE regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$'))
SELECT stop_id, route_id,
  printf('%02d:%02d:%02d', min(s) // 3600, (min(s) % 3600) // 60, min(s) % 60) AS first_departure,
  printf('%02d:%02d:%02d', max(s) // 3600, (max(s) % 3600) // 60, max(s) % 60) AS last_departure,
  count(DISTINCT (trip_id, stop_sequence)) AS departures
FROM calls GROUP BY stop_id, route_id
