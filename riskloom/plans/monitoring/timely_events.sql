-- The events whose own time is at most an hour from their arrival.
-- uses: decoded_events
SELECT *
FROM decoded_events
WHERE event_at BETWEEN msg_time - INTERVAL 1 HOUR AND msg_time + INTERVAL 1 HOUR
