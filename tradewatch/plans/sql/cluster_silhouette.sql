-- uses: scored_trades
WITH slots AS (
    SELECT line_id, cluster, generate_subscripts(features_array, 1) AS slot,
        unnest(features_array) AS value
    FROM scored_trades
), shapes AS (
    SELECT cluster AS other, slot, count(*) AS size, avg(value) AS mean, var_pop(value) AS spread
    FROM slots
    GROUP BY ALL
), distances AS (
    SELECT line_id, cluster, other, size, sum(pow(value - mean, 2) + spread) AS distance
    FROM slots JOIN shapes USING (slot)
    GROUP BY ALL
), compared AS (
    SELECT line_id, cluster,
        min(distance * size / nullif(size - 1, 0)) FILTER (other = cluster) AS a,
        min(distance) FILTER (other != cluster) AS b
    FROM distances
    GROUP BY ALL
)
SELECT cluster, count(*) AS trades,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM compared
GROUP BY cluster
