-- Routes, trips and calls per agency.
WITH rt AS (SELECT route_id, agency_id FROM routes),
tr AS (SELECT DISTINCT rt.agency_id, t.trip_id FROM trips t JOIN rt ON rt.route_id = t.route_id),
ca AS (SELECT DISTINCT tr.agency_id, st.trip_id, st.stop_sequence FROM stop_times st JOIN tr ON tr.trip_id = st.trip_id),
a AS (SELECT agency_id, count(*) AS routes FROM rt GROUP BY agency_id),
b AS (SELECT agency_id, count(*) AS trips FROM tr GROUP BY agency_id),
c AS (SELECT agency_id, count(*) AS calls FROM ca GROUP BY agency_id)
SELECT a.agency_id, a.routes, coalesce(b.trips, 0) AS trips, coalesce(c.calls, 0) AS calls
FROM a LEFT JOIN b ON a.agency_id IS NOT DISTINCT FROM b.agency_id
LEFT JOIN c ON a.agency_id IS NOT DISTINCT FROM c.agency_id
