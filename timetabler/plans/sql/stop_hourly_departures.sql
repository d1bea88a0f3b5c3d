-- Calls per stop and service hour on Saturday.
SELECT stop_id, hour, count(*) AS departures FROM (
  SELECT DISTINCT stop_id, CAST(split_part(departure_time, ':', 1) AS INT) AS hour, trip_id, stop_sequence
  FROM stop_times
  WHERE regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
    AND trip_id IN (SELECT trip_id FROM trips WHERE service_id IN (
      SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)))
GROUP BY stop_id, hour
