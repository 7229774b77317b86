SELECT product, version, signature, count(DISTINCT email) AS email_count
FROM reports
WHERE signature IS NOT NULL AND regexp_matches(email, '(?s)@.*\.[A-Za-z]{2}')
GROUP BY product, signature, ROLLUP (version)
