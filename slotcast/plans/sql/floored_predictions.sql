-- Similar-match estimates raised to the peer floor.
WITH pool AS (
    SELECT label, target, false AS upcoming, unnest(range(copies)) FROM training_labels
    WHERE tournament_name = ['meridian world cup'] AND if_contain_home_team = ['0']
    UNION ALL
    SELECT label, estimate, true, 0 FROM similar_match_forecast JOIN match_features USING (tournament_id, match_id)
    WHERE tournament_name = ['meridian world cup'] AND if_contain_home_team = ['0']
), floors AS (
    SELECT label, avg(target) - stddev_samp(target) AS lower_bound FROM pool GROUP BY label HAVING bool_or(upcoming)
)
SELECT tournament_id, match_id, label, f.estimate AS raw_estimate, lower_bound,
    greatest(f.estimate, lower_bound) AS estimate
FROM similar_match_forecast f LEFT JOIN floors USING (label)
