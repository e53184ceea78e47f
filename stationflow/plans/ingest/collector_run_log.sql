SELECT run_id, run_at, fetched_at, feed_last_updated, status, stations_in_payload,
       CASE WHEN status = 'OK' THEN (SELECT count(*) FROM live_status_merge AS m WHERE m.run_id = r.run_id) END
           AS rows_inserted,
       (epoch_us(fetched_at) - epoch_us(feed_last_updated)) / 1e6 AS feed_age_sec
FROM status_runs AS r
