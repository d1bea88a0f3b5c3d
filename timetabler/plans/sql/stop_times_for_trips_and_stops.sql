-- Stop times of trips of routes 20 and 20א at two exact stop names.
SELECT * FROM stop_times
WHERE trip_id IN (SELECT trip_id FROM trips WHERE route_id IN (
        SELECT route_id FROM routes WHERE route_short_name IN ('20', '20א')))
  AND stop_id IN (SELECT stop_id FROM stops WHERE stop_name IN ('ת. מרכזית טבטש בצ', 'שר/סחגאנ'))
