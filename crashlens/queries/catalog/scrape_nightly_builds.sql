-- uses: listing_links
WITH opened AS (
    SELECT f.*, link, regexp_extract_all(body, '[^[:space:]]+') AS words,
        regexp_extract(
            link, '^([^-]+)-([^-]+)\.en-US\.(linux-i686|linux-x86_64|mac|mac64|win32)\.txt$',
                ['product', 'version', 'platform']
        ) AS named
    FROM listing_links l
    JOIN build_files f ON f.run_id = l.run_id AND f.file_path = l.target
    WHERE contains(listing, '/nightly/')
)
SELECT named.product, named.version, named.platform, words[1]::BIGINT AS build_id,
    coalesce(string_split(words[2], '/')[-1], '') AS platform_changeset,
    coalesce(string_split(words[3], '/')[-1], '') AS app_changeset_1,
    coalesce(string_split(words[4], '/')[-1], '') AS app_changeset_2, link AS file_name, fetched_at AS first_fetched
FROM opened
WHERE named.product <> '' AND regexp_full_match(words[1], '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY named, build_id ORDER BY fetched_at, run_id, file_path) = 1
