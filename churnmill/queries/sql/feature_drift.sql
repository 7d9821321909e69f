WITH cells AS (
    SELECT * FROM (
        SELECT 'baseline' AS period, id, feature, value FROM (${feature_values})
        UNION ALL
        SELECT strftime(updated_at, '%Y-%m'), id::VARCHAR, feature, value
        FROM (${update_values}) JOIN (SELECT DISTINCT update_id AS id, updated_at FROM customer_updates) USING (id))
    JOIN feature_specs USING (feature)
), deciles AS (
    SELECT feature, min(value) AS edge
    FROM (SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
                 count(*) OVER (PARTITION BY feature) AS n
          FROM cells WHERE period = 'baseline' AND feature_kind = 'number'), range(1, 10) tenths(k)
    WHERE 10 * at_or_below >= k * n GROUP BY feature, k
), binned AS (
    SELECT period, source_column, CASE WHEN value IS NULL THEN -1 ELSE len([e FOR e IN edges IF e < value]) END AS bin
    FROM cells JOIN (SELECT feature, list(DISTINCT edge) AS edges FROM deciles GROUP BY feature) USING (feature)
    UNION ALL
    SELECT period, source_column, CASE WHEN sum(value) = 1 THEN arg_max(feature_no, value) ELSE -1 END
    FROM cells WHERE feature_kind = 'indicator' GROUP BY period, id, source_column
), counts AS (SELECT period, source_column, bin, count(*) AS n FROM binned GROUP BY ALL),
shares AS (
    SELECT period, source_column, bin, sum(n) OVER (PARTITION BY period, source_column) AS total,
           greatest(coalesce(n, 0) / total, 0.0001) AS share
    FROM (SELECT DISTINCT period, source_column FROM counts) JOIN (SELECT DISTINCT source_column, bin FROM counts) USING (source_column)
    LEFT JOIN counts USING (period, source_column, bin)
)
SELECT a.period AS year_month, source_column, a.total::BIGINT AS n_updates, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (source_column, bin)
WHERE a.period <> 'baseline' AND b.period = 'baseline'
GROUP BY ALL
