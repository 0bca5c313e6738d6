SELECT scan_id FROM api_visits GROUP BY scan_id HAVING count(fault) = 0
