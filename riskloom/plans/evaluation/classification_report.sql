-- uses: confusion_matrix
WITH classes AS (
    SELECT
        label::VARCHAR AS report_row,
        sum(row_count) FILTER (class_label = label AND predicted_label = label) AS correct,
        sum(row_count) FILTER (class_label = label)::BIGINT AS n,
        correct / greatest(sum(row_count) FILTER (predicted_label = label), 1) AS prec,
        correct / greatest(n, 1) AS rec,
        if(correct = 0, 0, 2 * prec * rec / (prec + rec)) AS f1
    FROM confusion_matrix, range(2) AS labels(label)
    GROUP BY label
),
lines(report_row, precision_score, recall_score, f1_score, support) AS (
    SELECT report_row, prec, rec, f1, n FROM classes
    UNION ALL
    SELECT 'macro avg', avg(prec), avg(rec), avg(f1), sum(n)::BIGINT FROM classes
    UNION ALL
    SELECT
        'weighted avg',
        sum(prec * n) / greatest(sum(n), 1),
        sum(rec * n) / greatest(sum(n), 1),
        sum(f1 * n) / greatest(sum(n), 1),
        sum(n)::BIGINT
    FROM classes
)
SELECT *, (SELECT sum(correct) / greatest(sum(n), 1) FROM classes) AS accuracy FROM lines
