-- uses: dated_crashes
SELECT crash_date, product, version, 'raw' AS payload, dump_bytes AS bytes FROM dated_crashes
WHERE dump_bytes IS NOT NULL
UNION ALL
SELECT crash_date, product, version, 'processed', strlen(stack_text)
FROM dated_crashes JOIN stack_dumps USING (uuid)
WHERE stack_text IS NOT NULL
