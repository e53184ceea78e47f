WITH latest AS (
    SELECT *, [trim(token, ' ') FOR token IN string_split(lower(coalesce(status_label, '')), '|')] AS tokens
    FROM visible_alerts
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, forecast_origin_utc ORDER BY published_at DESC, update_number DESC NULLS LAST,
        alert_id DESC
    ) = 1
)
SELECT event_id, forecast_origin_utc, alert_id, published_at AS publication_time_utc,
       (epoch_us(forecast_origin_utc) - epoch_us(published_at)) / 6e7 AS publication_age_minutes, affected,
       ('reroute' IN tokens)::INT AS status_reroute,
       ('suspended' IN tokens)::INT AS status_suspended,
       ('part-suspended' IN tokens)::INT AS status_part_suspended,
       ('stops-skipped' IN tokens)::INT AS status_stops_skipped,
       ('severe-delays' IN tokens)::INT AS status_severe_delays,
       ('delays' IN tokens)::INT AS status_delays,
       ('cancellations' IN tokens)::INT AS status_cancellations,
       ('express-to-local' IN tokens)::INT AS status_express_to_local,
       ('boarding-change' IN tokens)::INT AS status_boarding_change,
       ('information-outage' IN tokens)::INT AS status_information_outage
FROM latest
