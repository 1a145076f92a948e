-- Event labels per day and kind.
WITH scoped AS (
    SELECT *, 'arvenia' IN (team1, team2) AS at_home,
        CASE WHEN tournament_name LIKE '%league%' THEN 'national'
             WHEN tournament_name LIKE '%tour%' THEN 'tour' ELSE 'international' END AS scope
    FROM booking_snapshot
), days AS (
    SELECT match_date AS ds, max(stage) AS stage, max(match_category) AS format, max(tournament_name) AS name,
        max(tournament_type) AS pay_model, max(scope) AS scope, max('home_team') FILTER (at_home) AS home,
        max('home_team_' || scope || '_' || tournament_type) FILTER (at_home) AS super
    FROM scoped
    GROUP BY match_date
), entries AS (
    SELECT ds, kind, holiday
    FROM days UNPIVOT (holiday FOR kind IN (stage, format, name, pay_model, scope, home, super))
    UNION ALL
    SELECT unnest(generate_series(meaning[:10]::DATE, meaning[12:]::DATE, INTERVAL 1 DAY))::DATE,
        'period:' || term, term
    FROM lookups WHERE kind = 'period'
)
SELECT *, 0 AS lower_window, 0 AS upper_window FROM entries
