-- Every list element of every distinct training row's model features.
SELECT row_no, copies, feature, unnest(elements) AS value
FROM distinct_training_matches
UNPIVOT (elements FOR feature IN (vod_type, match_stage, tournament_name, match_type, if_contain_home_team,
    if_holiday, match_time, if_weekend, tournament_type, teams, continents, teams_tier))
