-- uses: correlation_counts
SELECT * FROM correlation_counts
