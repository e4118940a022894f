-- uses: inventory_rows
SELECT * EXCLUDE (key_values) FROM inventory_rows
