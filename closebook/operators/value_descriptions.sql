SELECT value_set_name, flex_value, min(description) AS accountdescription
FROM segment_values
WHERE language_code = 'US'
GROUP BY ALL
