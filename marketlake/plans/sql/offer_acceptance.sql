SELECT driver_id, count(*) AS offers, avg((coalesce(outcome, '') = 'accepted')::INT) AS accepted_share,
       avg((coalesce(outcome, '') = 'rejected')::INT) AS rejected_share, avg((coalesce(outcome, '') = 'timed_out')::INT) AS timeout_share
FROM zone_log WHERE kind = 'offer' GROUP BY driver_id
