SELECT run_id, file_path AS listing, link, file_path || link AS target
FROM (SELECT *, unnest(regexp_extract_all(body, 'href="([^"]*)"', 1)) AS link FROM build_files)
WHERE ends_with(file_path, '/')
