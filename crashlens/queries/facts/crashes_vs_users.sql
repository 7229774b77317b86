-- uses: crash_cells
SELECT * EXCLUDE (sample_fraction) FROM crash_cells
