WITH binned AS (
    SELECT *, if(is_onset, 20, 10) AS bins, least(greatest(floor(probability * bins), 0), bins - 1)::INT AS bin
    FROM outcome_losses
)
SELECT outcome, bin, bin / bins AS bin_lo, (bin + 1) / bins AS bin_hi, count(*) AS predictions,
       avg(probability) AS mean_prediction, avg(observed) AS observed_rate, count(*) >= 30 AS is_reportable
FROM binned
GROUP BY ALL
