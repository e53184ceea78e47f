-- Every poll's predictors, with the slots that it reports and their excess over a positive capacity.
SELECT g.*,
       p.num_bikes_available::BIGINT + p.num_bikes_disabled + p.num_docks_available + p.num_docks_disabled
           AS reported_total,
       CASE WHEN capacity > 0 THEN reported_total - capacity END AS excess
FROM gold_predictors AS g JOIN valid_polls AS p USING (station_id, fetched_at)
