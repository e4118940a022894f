-- uses: asset_rows
SELECT * EXCLUDE (key_values) FROM asset_rows
