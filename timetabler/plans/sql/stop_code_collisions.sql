-- Stop codes held by two or more stops.
SELECT stop_code, list_sort(list(stop_id)) AS stop_ids, count(*) AS stops
FROM stops WHERE stop_code IS NOT NULL GROUP BY stop_code HAVING count(*) >= 2
