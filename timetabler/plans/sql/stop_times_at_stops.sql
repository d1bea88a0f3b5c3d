-- Stop times at the stops of six codes.
SELECT * FROM stop_times WHERE stop_id IN (SELECT stop_id FROM stops WHERE stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048'))
