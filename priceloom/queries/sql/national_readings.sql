-- National readings of listed divisions.
-- uses: index_readings
SELECT * FROM index_readings JOIN divisions USING (division_code) WHERE dataset_id = 'cpi_headline'
