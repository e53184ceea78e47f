-- The outcomes of both model families, each with its clipped probability and its log loss.
WITH outcomes AS (SELECT * FROM onset_outcomes UNION ALL BY NAME SELECT * FROM grid_outcomes)
SELECT *, outcome IN ('bike', 'dock') AS is_onset, least(greatest(probability, 1e-12), 1 - 1e-12) AS p,
       -ln(if(observed = 1, p, 1 - p)) AS loss
FROM outcomes
