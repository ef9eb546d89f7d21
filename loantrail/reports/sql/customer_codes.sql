SELECT customer_id,
       if(trim(segment_code, ' ') != '', upper(trim(segment_code, ' ')), 'UNKNOWN') AS segment,
       if(trim(region_code, ' ') != '', upper(trim(region_code, ' ')), 'UNKNOWN') AS region_code
FROM (SELECT DISTINCT customer_id FROM {active_contracts})
LEFT JOIN borrowers USING (customer_id)
