-- Dates each service runs on within its validity range.
WITH c AS (SELECT *, try_strptime(start_date, '%Y%m%d')::DATE AS s, try_strptime(end_date, '%Y%m%d')::DATE AS e
           FROM calendar),
d AS (SELECT c.*, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS service_date
      FROM c WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT service_id, service_date FROM d
WHERE coalesce([sunday, monday, tuesday, wednesday, thursday, friday, saturday][dayofweek(service_date) + 1], 0) = 1
