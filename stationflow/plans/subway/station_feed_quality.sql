WITH listed AS (
    SELECT DISTINCT station_id, unnest(feed_groups) AS feed FROM subway_station_links
    JOIN subway_stops USING (station_complex_id)
), feeds AS (
    SELECT DISTINCT l.station_id, feed
    FROM subway_station_links AS l LEFT JOIN listed ON l.station_id = listed.station_id AND feed IS NOT NULL
), hours AS (
    SELECT *, count(*) OVER (PARTITION BY wall) > 1 AS is_repeated FROM study_hours
), per_feed AS (
    SELECT feed, hour_utc, is_repeated, count(*) FILTER (NOT feed_ok) AS bad,
           count(*) FILTER (status = 'unjudged') AS unjudged,
           count(DISTINCT clock) <> 4 OR count(feed_ok) < count(*) OR count(status) < count(*) AS is_incomplete
    FROM (SELECT * FROM (SELECT DISTINCT feed FROM feeds), hours) AS h
    LEFT JOIN subway_coverage AS c
        ON kind = 'feed_bin' AND feed_group = feed AND c.day_ny = h.day_ny AND left(clock, 2) = strftime(wall, '%H')
    GROUP BY ALL
)
SELECT station_id, hour_utc, bool_or(bad > 0) AS feed_problem, bool_or(unjudged > 0) AS feed_unjudged,
       bool_or(is_incomplete) AS feed_status_missing, is_repeated AS feed_clock_ambiguous
FROM feeds JOIN per_feed ON feeds.feed IS NOT DISTINCT FROM per_feed.feed
GROUP BY ALL
