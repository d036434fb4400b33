-- The ten other hosts whose show buyers overlap most with each host's.
WITH a AS (
    SELECT DISTINCT credited_host_id AS host_id, buyer_id FROM ({{credited_latest_orders}}) AS c
    WHERE show_id IS NOT NULL AND buyer_id IS NOT NULL AND credited_host_id IS NOT NULL
), n AS (SELECT host_id, count(*) AS buyers FROM a GROUP BY host_id), pairs AS (
    SELECT x.host_id, y.host_id AS other_host_id, count(*) AS shared_buyers
    FROM a AS x JOIN a AS y ON y.buyer_id = x.buyer_id AND y.host_id <> x.host_id GROUP BY ALL
), scored AS (
    SELECT p.*, p.shared_buyers / (n.buyers + m.buyers - p.shared_buyers) AS similarity
    FROM pairs AS p JOIN n ON n.host_id = p.host_id JOIN n AS m ON m.host_id = p.other_host_id
)
SELECT host_id, CAST(row_number() OVER (PARTITION BY host_id ORDER BY similarity DESC, other_host_id) AS INT) AS rank,
    other_host_id, shared_buyers, similarity
FROM scored QUALIFY rank <= 10
