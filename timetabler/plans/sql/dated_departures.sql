-- Date-checked flagship boards for 2026-08-16 to 2026-08-29.
WITH c AS (SELECT *, try_strptime(start_date, '%Y%m%d')::DATE AS s, try_strptime(end_date, '%Y%m%d')::DATE AS e
           FROM calendar),
dates AS (SELECT unnest(generate_series(DATE '2026-08-16', DATE '2026-08-29', INTERVAL 1 DAY))::DATE AS service_date),
sd AS (SELECT c.service_id, dates.service_date FROM c JOIN dates ON dates.service_date BETWEEN c.s AND c.e
       WHERE coalesce([sunday, monday, tuesday, wednesday, thursday, friday, saturday][dayofweek(dates.service_date) + 1], 0) = 1)
SELECT sd.service_date, r.route_short_name, st.departure_time, s.stop_name, min(t.direction_id) AS direction_id
FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
JOIN sd ON sd.service_id = t.service_id
WHERE s.stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048') AND r.route_short_name IN ('60', '71')
GROUP BY sd.service_date, r.route_short_name, st.departure_time, st.stop_id, s.stop_name
