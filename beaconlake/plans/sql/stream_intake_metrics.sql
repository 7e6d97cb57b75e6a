SELECT event_type, date_trunc('minute', received_at) AS minute_at, count(*) AS requests,
       coalesce(sum(len(elements)), 0)::BIGINT AS records,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       count(*) - count(elements) AS unreadable
FROM beacon_bodies
WHERE event_type IS NOT NULL
GROUP BY ALL
