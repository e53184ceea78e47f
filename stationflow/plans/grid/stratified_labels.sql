-- Every eligible grid row twice: under its station's stratum, and under "all".
SELECT grid_labels.*, timezone('America/New_York', prediction_time_utc) AS wall,
       unnest([coalesce(selection_stratum, 'unselected'), 'all']) AS stratum
FROM grid_labels LEFT JOIN cohort_selection USING (station_id)
WHERE eligible = 1
