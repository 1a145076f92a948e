-- Real live cricket matches.
SELECT DISTINCT
    contentid AS content_id, tournamentid AS tournament_id, sportsseasonid AS season_id,
    sportsseasonname AS season, title, lower(shortsummary) AS shortsummary,
    premium, monetisable, languageid, freeduration,
    make_timestamp(startdate * 1000000)::DATE AS start_date,
    make_timestamp(enddate * 1000000)::DATE AS end_date,
    EXISTS (FROM lookups WHERE kind = 'focal' AND contains(lower(sportsseasonname), term)) AS focal
FROM cms_records
WHERE origin = 'match' AND contenttype = 'SPORT_LIVE' AND lower(gamename) = 'cricket'
  AND contains(lower(title), ' vs ')
  AND NOT regexp_matches(lower(shortsummary), 'mock|shadow|test stream|dummy')
  AND NOT hidden AND NOT deleted AND NOT replay AND NOT highlight
