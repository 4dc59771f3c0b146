-- Messages by batch and type.
SELECT batch_start_s, msg_type, count(*) AS n_messages, count(DISTINCT mmsi) AS n_senders,
    count(*) FILTER (usable) AS n_usable,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_start_s) AS share
FROM logged_reports GROUP BY batch_start_s, msg_type
