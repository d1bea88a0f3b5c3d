-- Stop ids of six stop codes.
SELECT DISTINCT stop_id FROM stops WHERE stop_code IN ('20030', '20033', '20036', '20039', '20042', '20048')
