-- uses: history_rows
WITH labels AS (
    SELECT class_label, count(*) AS row_count, count(*) FILTER (is_finite) AS usable_count
    FROM history_rows
    WHERE class_label IS NOT NULL
    GROUP BY class_label
)
SELECT
    class_label,
    row_count,
    row_count / (SELECT count(*) FROM card_history) AS row_share,
    usable_count,
    row_number() OVER (ORDER BY row_count DESC, class_label)::INT AS size_rank,
    CASE class_label
        WHEN 0 THEN 1
        WHEN 1 THEN (SELECT nullif(l.usable_count, 0) FROM labels l WHERE l.class_label = 0)
            / nullif(usable_count, 0)
    END AS class_weight
FROM labels
