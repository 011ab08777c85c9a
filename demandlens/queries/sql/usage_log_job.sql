SELECT DISTINCT event_id, ts, event_type, catalog_number, title, section_name
FROM report_interactions
WHERE event_type = 'copy'
   OR (event_type = 'click' AND click_x > 90 AND section_name IS DISTINCT FROM 'growth')
