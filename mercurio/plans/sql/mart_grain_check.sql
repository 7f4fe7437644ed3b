-- Days on more than one mart row.
SELECT data, count(*) AS linhas FROM (%%commercial_health_incremental%%) GROUP BY data HAVING count(*) > 1
