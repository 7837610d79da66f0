SELECT * REPLACE ('{"$date":"' || iso_text(event_time) || '"}' AS event_time, CAST(price AS DOUBLE) AS price)
FROM build_events
