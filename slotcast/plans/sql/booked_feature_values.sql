-- Every list element of every booking's model features.
SELECT tournament_id, match_id, match_date, tournament, finished, feature,
    generate_subscripts(elements, 1) AS slot, unnest(elements) AS value
FROM match_features
UNPIVOT (elements FOR feature IN (vod_type, match_stage, tournament_name, match_type, if_contain_home_team,
    if_holiday, match_time, if_weekend, tournament_type, teams, continents, teams_tier))
