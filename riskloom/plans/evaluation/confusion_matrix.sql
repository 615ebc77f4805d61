-- uses: predictions
SELECT actual::INT AS class_label, predicted::INT AS predicted_label, count(id) AS row_count
FROM (FROM range(2) AS a(actual), range(2) AS b(predicted))
LEFT JOIN predictions ON predictions.class_label = actual AND (p > 0.5)::INT = predicted
GROUP BY actual, predicted
