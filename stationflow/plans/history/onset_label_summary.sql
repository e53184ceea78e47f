SELECT outcome, count(*) AS polls, count(target) AS labelled_polls, avg(target) AS onset_share
FROM onset_examples
GROUP BY ALL
