-- The saved bundles with their thresholds and divisors; age 1 is the live one.
SELECT
    model_version,
    feature_mean,
    [if(std = 0, 1, std) FOR std IN feature_std] AS divisor,
    coalesce((threshold_json ->> 'threshold')::DOUBLE, 0.70) AS threshold,
    row_number() OVER (ORDER BY model_version DESC) AS age
FROM model_bundles
