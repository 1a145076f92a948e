-- Pairing, order, stage and start slot within each season.
WITH played AS (
    SELECT season, content_id, start_date,
        string_split(string_split(string_split(trim(lower(title), ' '), ': ')[-1], ', ')[1], ' vs ') AS teams
    FROM live_match_catalog
    WHERE season IS NOT NULL AND start_date IS NOT NULL AND NOT regexp_matches(lower(title), 'warm-up|follow on')
    QUALIFY row_number() OVER (PARTITION BY season, content_id ORDER BY start_date, title) = 1
), named AS (
    SELECT season, content_id, start_date,
        string_agg(coalesce(term, team), ' vs ' ORDER BY coalesce(term, team)) AS matchup
    FROM (SELECT *, unnest(teams) AS team FROM played)
    LEFT JOIN lookups ON kind = 'team_short' AND meaning = team
    GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY season ORDER BY start_date, content_id)::INT AS match_no,
        row_number() OVER (PARTITION BY season ORDER BY start_date DESC, content_id DESC)::INT AS from_end,
        count(*) OVER (PARTITION BY season) >= 4 AND NOT contains(lower(season), 'tour') AS has_knockouts
    FROM named
)
SELECT season, content_id, start_date, matchup, match_no,
    CASE WHEN has_knockouts AND from_end = 1 THEN 'final'
         WHEN has_knockouts AND from_end <= 3 THEN 'semi-final' ELSE 'group' END AS stage,
    if(stage = 'group', 100, from_end) AS knockout_rank,
    (hour(make_timestamp((first_break + 3620 + 19800) * 1000000)) // 6)::INT AS start_slot
FROM numbered
LEFT JOIN (SELECT content_id, min(break_start) AS first_break FROM playout_breaks GROUP BY ALL) USING (content_id)
