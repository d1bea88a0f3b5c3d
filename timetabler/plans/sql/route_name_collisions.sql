-- Route short names held by two or more routes.
SELECT route_short_name, count(*) AS routes, count(DISTINCT agency_id) AS agencies
FROM routes WHERE route_short_name IS NOT NULL GROUP BY route_short_name HAVING count(*) >= 2
