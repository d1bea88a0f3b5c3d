-- Saturday calls rolled up to parent stations per route name.
WITH trips_on AS (SELECT DISTINCT trip_id, route_id, direction_id FROM trips WHERE service_id IN (
    SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)),
stations AS (SELECT stop_id AS station_id FROM stops WHERE location_type = 1),
members AS (SELECT stop_id, parent_station AS station_id FROM stops WHERE parent_station IN (SELECT station_id FROM stations)
            UNION SELECT station_id, station_id FROM stations),
t AS (SELECT DISTINCT trips_on.trip_id, r.route_short_name FROM trips_on JOIN routes r ON r.route_id = trips_on.route_id)
SELECT m.station_id, t.route_short_name, count(DISTINCT (st.trip_id, st.stop_sequence)) AS departures
FROM stop_times st JOIN members m ON m.stop_id = st.stop_id JOIN t ON t.trip_id = st.trip_id
GROUP BY m.station_id, t.route_short_name
