-- uses: joined_facts
SELECT s.dataset, f.*
FROM joined_facts f
JOIN extract_specs s ON f.sales_day BETWEEN s.start_date AND s.end_date
WHERE list_contains(s.franchises, f.franchise)
  AND list_contains(s.locations, CASE s.location_level
          WHEN 'selling_division' THEN selling_division WHEN 'area' THEN area
          WHEN 'group_region' THEN group_region WHEN 'region' THEN f.region
          WHEN 'country' THEN country END)
