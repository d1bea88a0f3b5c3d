-- Trips per route and weekday (0 Sunday) split into outbound (0), inbound (1) and other directions.
WITH days AS (
    SELECT service_id, 0 AS day_index FROM calendar WHERE sunday = 1
    UNION ALL SELECT service_id, 1 FROM calendar WHERE monday = 1
    UNION ALL SELECT service_id, 2 FROM calendar WHERE tuesday = 1
    UNION ALL SELECT service_id, 3 FROM calendar WHERE wednesday = 1
    UNION ALL SELECT service_id, 4 FROM calendar WHERE thursday = 1
    UNION ALL SELECT service_id, 5 FROM calendar WHERE friday = 1
    UNION ALL SELECT service_id, 6 FROM calendar WHERE saturday = 1),
t AS (SELECT DISTINCT tr.route_id, d.day_index, tr.direction_id, tr.trip_id
      FROM trips tr JOIN days d ON d.service_id = tr.service_id),
c AS (SELECT route_id, day_index,
             count(*) FILTER (WHERE direction_id = 0) AS outbound_trips,
             count(*) FILTER (WHERE direction_id = 1) AS inbound_trips,
             count(*) FILTER (WHERE direction_id IS NULL OR direction_id NOT IN (0, 1)) AS other_trips
      FROM t GROUP BY route_id, day_index)
SELECT route_id, day_index, outbound_trips, inbound_trips, other_trips,
       (outbound_trips = 0) <> (inbound_trips = 0) AS one_way
FROM c
