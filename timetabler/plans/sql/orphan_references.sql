-- Reference values without a parent row.
SELECT 'stop_times.trip_id' AS reference, trip_id AS value, count(*) AS rows FROM stop_times
WHERE trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) GROUP BY trip_id UNION ALL
SELECT 'stop_times.stop_id', stop_id, count(*) FROM stop_times
WHERE stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) GROUP BY stop_id UNION ALL
SELECT 'trips.route_id', route_id, count(*) FROM trips
WHERE route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) GROUP BY route_id UNION ALL
SELECT 'trips.service_id', service_id, count(*) FROM trips
WHERE service_id NOT IN (SELECT service_id FROM calendar WHERE service_id IS NOT NULL) GROUP BY service_id
