-- The six risk bands, from their lower edge up to but not including their upper one.
SELECT *
FROM (VALUES
    (1, '0-20', '-inf'::DOUBLE, 20),
    (2, '20-40', 20, 40),
    (3, '40-60', 40, 60),
    (4, '60-80', 60, 80),
    (5, '80-90', 80, 90),
    (6, '90-100', 90, 'inf'::DOUBLE)
) AS bands(risk_order, risk_level, low, high)
