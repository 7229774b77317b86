-- uses: stack_modules
SELECT * EXCLUDE (source) FROM stack_modules WHERE source = 'walker'
