-- uses: top_crasher_trends
WITH named AS (
    SELECT t.*, product_name, count(DISTINCT product_version_id) OVER (PARTITION BY product_name) AS versions
    FROM top_crasher_trends t
    JOIN product_versions USING (product_version_id)
), moves AS (
    SELECT product_name, product_version_id, signature, rank_change, current_rank FROM named
    UNION ALL
    SELECT product_name, NULL, signature, sum(rank_change)::INT, ceil(sum(current_rank) / max(versions))::INT
    FROM named
    WHERE rank_change <> 0
    GROUP BY product_name, signature
)
SELECT product_name, product_version_id, if(rank_change > 0, 'up', 'down') AS direction,
    (row_number() OVER (
        PARTITION BY product_name, product_version_id, direction ORDER BY abs(rank_change) DESC, current_rank, signature
    ))::INT AS list_position,
    signature, rank_change, current_rank
FROM moves
WHERE rank_change <> 0
QUALIFY list_position <= 15
