-- uses: cleaned_urls
SELECT url, url_domain, count(*) AS crash_count FROM cleaned_urls GROUP BY ALL
