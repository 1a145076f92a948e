-- One typed row per requested match.
WITH listed AS (
    SELECT *, coalesce(request -> 'matchDetails', request -> 'matchDetailsResponses')::JSON[] AS matches
    FROM booking_documents
), entries AS (
    SELECT fetch_id, cd, request ->> 'id' AS request_id, generate_subscripts(matches, 1)::INT AS entry,
        json_merge_patch(request, unnest(matches)) AS m
    FROM listed
), with_teams AS (
    SELECT *, coalesce(m -> 'teams', m -> 'team', m -> 'teamResponses') AS teams,
        lower(teams ->> '$[0].tier') AS raw_tier1, lower(teams ->> '$[1].tier') AS raw_tier2,
        lower(m ->> 'matchType') AS raw_stage
    FROM entries
)
SELECT fetch_id, entry, cd AS request_date, request_id,
    try_cast(m ->> 'tournamentId' AS BIGINT) AS tournament_id,
    try_cast(m ->> 'seasonId' AS BIGINT) AS season_id,
    try_cast(m ->> 'matchId' AS BIGINT) AS match_id,
    lower(m ->> 'tournamentName') AS tournament_name,
    lower(m ->> 'seasonName') AS season_name,
    lower(m ->> 'tournamentType') AS tournament_type,
    try_cast(m ->> 'svodFreeTimeDuration' AS INT) AS svod_free_time_duration,
    try_cast(regexp_extract(m ->> 'matchDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
    try_cast(m ->> 'matchStartHour' AS INT) AS match_start_hour,
    try_cast(m ->> 'estimatedMatchDuration' AS INT) AS estimated_match_duration,
    lower(m ->> 'matchCategory') AS match_category,
    CASE WHEN raw_stage LIKE '%group%' THEN 'group' WHEN raw_stage LIKE '%knockout%' THEN 'final' ELSE raw_stage END
        AS stage,
    lower(teams ->> '$[0].name') AS team1,
    lower(teams ->> '$[1].name') AS team2,
    if(raw_tier1 LIKE '%tier%', raw_tier1, 'tier' || raw_tier1) AS tier1,
    if(raw_tier2 LIKE '%tier%', raw_tier2, 'tier' || raw_tier2) AS tier2,
    try_cast(m ->> 'fixedBreak' AS BIGINT) * try_cast(m ->> 'averageBreakDuration' AS BIGINT)
        + try_cast(m ->> 'adhocBreak' AS BIGINT) * try_cast(m ->> 'adhocBreakDuration' AS BIGINT) AS break_seconds,
    lower(m ->> 'publicHoliday') AS public_holiday,
    [lower(name) FOR name IN m ->> '$.contentLanguages[*]'] AS content_languages,
    [lower(name) FOR name IN m ->> '$.platformsSupported[*]'] AS platforms_supported
FROM with_teams
WHERE tournament_id IS NOT NULL AND match_id IS NOT NULL AND match_date IS NOT NULL
