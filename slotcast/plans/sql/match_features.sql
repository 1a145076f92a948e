-- The model features of every booking.
WITH bookings AS (
    SELECT b.* EXCLUDE (team1, team2, tournament_type, tournament_name), r.team1, r.team2, r.content_id,
        b.tournament_type AS pay_model, b.tournament_name AS name,
        CASE WHEN season_name LIKE '%league%' THEN 'national' WHEN season_name LIKE '%tour%' THEN 'tour'
             WHEN season_name IS NOT NULL THEN 'international' END AS scope,
        (SELECT map(list(term), list(meaning)) FROM lookups WHERE kind = 'continent') AS continent,
        b.match_date::VARCHAR IN (SELECT term FROM lookups WHERE kind = 'holiday') AS on_holiday
    FROM booking_snapshot b JOIN resolved_bookings r USING (tournament_id, match_id)
)
SELECT tournament_id, match_id, content_id, match_date, finished, season_name AS tournament,
    [pay_model] AS vod_type, [stage] AS match_stage, [name] AS tournament_name, [match_category] AS match_type,
    [CASE WHEN 'arvenia' IN (team1, team2) THEN '1' WHEN '<unk>' IN (team1, team2) THEN '<unk>' ELSE '0' END]
        AS if_contain_home_team,
    [CASE public_holiday WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE if(on_holiday, '1', '0') END] AS if_holiday,
    [(match_start_hour // 6)::VARCHAR] AS match_time,
    [if(isodow(match_date) >= 6, '1', '0')] AS if_weekend,
    [scope] AS tournament_type,
    [team1, team2] AS teams,
    [if(scope = 'national', 'AS', coalesce(continent[team], 'AS')) FOR team IN [team1, team2]] AS continents,
    [if(tier LIKE '%unknown%', 'tier1', tier) FOR tier IN [tier1, tier2]] AS teams_tier,
    [svod_free_time_duration::VARCHAR] AS free_timer
FROM bookings
