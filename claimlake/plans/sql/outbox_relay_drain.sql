-- The next 100 unpublished claim.adjudicated events in creation order.
SELECT CAST(row_number() OVER (ORDER BY created_at, event_id) AS INTEGER) AS rank_no,
       event_id, aggregate_id, payload, created_at
FROM outbox
WHERE event_type = 'claim.adjudicated' AND published_at IS NULL
ORDER BY created_at, event_id
LIMIT 100
