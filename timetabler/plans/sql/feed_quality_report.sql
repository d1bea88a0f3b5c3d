-- Rows breaking each integrity rule.
SELECT 'trips.duplicate_row' AS rule, (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS bad_rows UNION ALL
SELECT 'stop_times.duplicate_row', (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times)) UNION ALL
SELECT 'trips.missing_route', count(*) FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes) UNION ALL
SELECT 'trips.missing_service', count(*) FROM trips WHERE service_id NOT IN (SELECT service_id FROM calendar) UNION ALL
SELECT 'stop_times.missing_trip', count(*) FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips) UNION ALL
SELECT 'stop_times.missing_stop', count(*) FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops) UNION ALL
SELECT 'stop_times.bad_time', count(*) FROM stop_times
  WHERE departure_time IS NULL OR NOT regexp_matches(departure_time, '^\d{1,2}:[0-5]\d:[0-5]\d$') UNION ALL
SELECT 'calendar.bad_range', count(*) FROM calendar
  WHERE try_strptime(start_date, '%Y%m%d') > try_strptime(end_date, '%Y%m%d') UNION ALL
SELECT 'calendar.null_flag', count(*) FROM calendar
  WHERE sunday IS NULL OR monday IS NULL OR tuesday IS NULL OR wednesday IS NULL OR thursday IS NULL
     OR friday IS NULL OR saturday IS NULL UNION ALL
SELECT 'routes.null_short_name', count(*) FROM routes WHERE route_short_name IS NULL OR route_short_name = ''
