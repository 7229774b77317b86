WITH versions AS (
    SELECT version, string_split(version, '.') AS pieces
    FROM (
        SELECT version FROM reports
        UNION SELECT unnest([version_string, release_version, '4.0', '11.0']) FROM product_versions
    )
), padded AS (
    SELECT version, place, coalesce(pieces[place], '0') AS piece,
        regexp_extract(piece, '^([0-9]*)([A-Za-z]*)([0-9]*)([A-Za-z]*)', ['n1', 't1', 'n2', 't2']) AS p
    FROM versions, (SELECT unnest(generate_series(1, max(len(pieces)))) AS place FROM versions)
)
SELECT version,
    list(
        {
            star: piece = '*',
            n1: coalesce(try_cast(p.n1 AS HUGEINT), 0) + ends_with(piece, '+')::INT,
            t1: if(ends_with(piece, '+'), 'pre', coalesce(nullif(p.t1, ''), '~')),
            n2: coalesce(try_cast(p.n2 AS HUGEINT), 0),
            t2: coalesce(nullif(p.t2, ''), '~')
        }
        ORDER BY place
    ) AS sort_key
FROM padded
GROUP BY version
HAVING bool_and(regexp_full_match(piece, '\*|[0-9]+\+|[0-9]*[A-Za-z]*[0-9]*[A-Za-z]*'))
    AND NOT regexp_matches(version, '[0-9]{19}')
