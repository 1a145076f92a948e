-- Group means of the most alike tournament.
WITH based AS (
    SELECT m.*, t.tournament AS base_tournament, list_contains(m.teams, 'arvenia') AS at_home,
        m.match_stage[1] IN ('semi-final', 'final') AS knockout
    FROM match_features m, training_matches t
    WHERE NOT finished
    QUALIFY row_number() OVER (PARTITION BY tournament_id, match_id ORDER BY
        CASE WHEN m.match_type IS DISTINCT FROM t.match_type THEN 0
             WHEN m.vod_type IS DISTINCT FROM t.vod_type THEN 1
             WHEN m.tournament_type IS DISTINCT FROM t.tournament_type THEN 2
             WHEN m.tournament_name IS DISTINCT FROM t.tournament_name THEN 3 ELSE 4 END DESC,
        t.match_date DESC, t.tournament) = 1
), means AS (
    SELECT tournament_id, match_id, label, base_tournament, at_home AND knockout AS boosted, [
        avg(target) FILTER (knockout AND t.match_stage = m.match_stage),
        avg(target) FILTER (list_sort(t.teams) = list_sort(m.teams)),
        avg(target) FILTER (at_home AND list_contains(t.teams, 'arvenia')),
        avg(target) FILTER (t.match_stage = m.match_stage),
        avg(target)] AS options
    FROM based m JOIN (SELECT *, unnest(range(copies)) FROM training_labels) t ON t.tournament = base_tournament
    WHERE label LIKE '%watch%'
    GROUP BY ALL
), chosen AS (
    SELECT *, [place FOR mean, place IN options IF mean IS NOT NULL][1] AS place FROM means
)
SELECT tournament_id, match_id, label, base_tournament,
    ['knockout', 'same_teams', 'home', 'stage', 'all'][place] AS basis,
    CASE WHEN boosted IS NOT TRUE THEN options[place]
         WHEN label LIKE '%rate' THEN least(options[place] + 0.1, 1) ELSE options[place] * 1.5 END AS estimate
FROM chosen
