-- Subscribers projected to each upcoming match.
WITH seasons AS (
    SELECT season_name, min(match_date) AS first_day, max(match_date) AS last_day
    FROM booking_snapshot WHERE season_name IS NOT NULL GROUP BY ALL
), measured AS (
    SELECT seasons.*, a.subscribers AS at_first, b.subscribers AS at_last,
        row_number() OVER (ORDER BY last_day DESC, season_name) AS recency
    FROM seasons JOIN active_subscribers a ON a.ds = first_day JOIN active_subscribers b ON b.ds = last_day
), growth AS (
    SELECT p.last_day AS since, p.at_last AS base,
        if(p.first_day > q.last_day, (p.at_first - q.at_last) / (p.first_day - q.last_day), 0) AS gap_slope,
        if(p.last_day > p.first_day, (p.at_last - p.at_first) / (p.last_day - p.first_day), 0) AS season_slope
    FROM measured p, measured q WHERE p.recency = 1 AND q.recency = 2
)
SELECT tournament_id, match_id, match_date, gap_slope, season_slope,
    base + gap_slope * (first_day - since) + season_slope * (match_date - first_day) AS projected_subscribers
FROM booking_snapshot JOIN seasons USING (season_name), growth
WHERE NOT finished
