-- Rows surviving each stage of the flagship board.
WITH r AS (SELECT * FROM routes WHERE route_short_name IN ('60', '71')),
s AS (SELECT DISTINCT stop_id FROM stops WHERE stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048')),
c AS (SELECT * FROM calendar WHERE coalesce(saturday, 0) = 1),
t AS (SELECT * FROM trips WHERE route_id IN (SELECT route_id FROM r) AND service_id IN (SELECT service_id FROM c)),
st AS (SELECT * FROM stop_times WHERE stop_id IN (SELECT stop_id FROM s) AND trip_id IN (SELECT trip_id FROM t)),
b AS (SELECT route_short_name, departure_time, st.stop_id
      FROM st JOIN t USING (trip_id) JOIN r USING (route_id) GROUP BY ALL)
SELECT 'routes' AS stage, count(*) AS row_count FROM r UNION ALL
SELECT 'stops', count(*) FROM s UNION ALL
SELECT 'services', count(*) FROM c UNION ALL
SELECT 'trips', count(*) FROM t UNION ALL
SELECT 'stop_times', count(*) FROM st UNION ALL
SELECT 'departures', count(*) FROM b
