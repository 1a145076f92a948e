-- Match reach against season reach.
WITH seasons AS (
    SELECT season, count(DISTINCT dw_d_id) AS season_reach
    FROM billed_overlaps JOIN season_matches USING (cd, content_id) GROUP BY season
)
SELECT season, cd, content_id, total_reach AS match_reach, season_reach,
    count(*) OVER (PARTITION BY season) AS season_matches, total_reach / season_reach AS reach_rate
FROM season_matches JOIN match_inventory USING (cd, content_id) JOIN seasons USING (season)
WHERE total_reach > 0
