-- uses: cleaned_records
SELECT * EXCLUDE (reason) FROM cleaned_records WHERE reason IS NULL
