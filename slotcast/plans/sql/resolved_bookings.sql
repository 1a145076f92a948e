-- Corrected teams and the content id of every booking.
WITH known AS (
    SELECT unnest(teams) AS name FROM training_matches UNION SELECT '<unk>'
), booked AS (
    SELECT tournament_id, match_id, match_date, unnest([1, 2]) AS side,
        coalesce(nullif(unnest([team1, team2]), 'unknown'), '<unk>') AS written
    FROM booking_snapshot
), spelt AS (
    SELECT *, coalesce((SELECT name FROM known WHERE name = written),
        (SELECT min(name) FROM known WHERE levenshtein(name, written) <= 1), written) AS spelling
    FROM booked
), overridden AS (
    SELECT spelt.*, coalesce(string_split(meaning, '|')[side], spelling) AS team
    FROM spelt LEFT JOIN lookups ON kind = 'team_override' AND term = match_date::VARCHAR
), paired AS (
    SELECT tournament_id, match_id, match_date, list(team ORDER BY side) AS teams,
        list(meaning ORDER BY side) AS shorts, bool_or(spelling != written) AS corrected
    FROM overridden LEFT JOIN lookups ON kind = 'team_short' AND term = team
    GROUP BY ALL
), linked AS (
    SELECT *, (
        SELECT min(content_id) FROM live_match_catalog
        WHERE start_date = match_date AND (
            contains(lower(title), teams[1] || ' vs ' || teams[2])
            OR contains(lower(title), teams[2] || ' vs ' || teams[1])
            OR contains(lower(title), shorts[1] || ' vs ' || shorts[2])
            OR contains(lower(title), shorts[2] || ' vs ' || shorts[1]))) AS found
    FROM paired
)
SELECT tournament_id, match_id, match_date, teams[1] AS team1, teams[2] AS team2, corrected,
    coalesce(found, match_date || '#-#' || match_id) AS content_id, found IS NOT NULL AS in_catalog
FROM linked
