-- uses: checked_requests
SELECT * FROM checked_requests WHERE error_code IS NULL
