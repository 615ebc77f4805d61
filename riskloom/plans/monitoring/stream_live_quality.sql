-- uses: decided_events
SELECT
    date_trunc('hour', msg_time) AS msg_hour,
    count(*) FILTER (class_label = 1 AND status = 'REJECTED') AS tp,
    count(*) FILTER (class_label = 0 AND status = 'REJECTED') AS fp,
    count(*) FILTER (class_label = 1 AND status = 'APPROVED') AS fn,
    count(*) FILTER (class_label = 0 AND status = 'APPROVED') AS tn,
    count(*) - tp - fp - fn - tn AS unlabelled_count,
    avg(fraud_probability) AS mean_probability
FROM decided_events
WHERE age = 1
GROUP BY 1
