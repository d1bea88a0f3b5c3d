-- Stop ids of two exact stop names.
SELECT DISTINCT stop_id FROM stops WHERE stop_name IN ('ת. מרכזית טבטש בצ', 'שר/סחגאנ')
