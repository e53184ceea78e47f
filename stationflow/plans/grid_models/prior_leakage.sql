WITH paired AS (
    SELECT unnest(['empty', 'full']) AS outcome, unnest([empty_label, full_label]) AS label,
           unnest([p.prior_empty, p.prior_full]) AS own, unnest([o.prior_empty, o.prior_full]) AS held_out
    FROM split_labels
    JOIN out_of_fold_priors AS o USING (station_id, prediction_time_utc)
    JOIN station_hour_priors AS p USING (station_id, hour_local, is_weekend)
)
SELECT outcome, count(*) AS train_rows, nullif(corr(own, label), 'NaN'::DOUBLE) AS in_sample_correlation,
       nullif(corr(held_out, label), 'NaN'::DOUBLE) AS out_of_fold_correlation
FROM paired
GROUP BY ALL
