-- Values of upcoming matches that training never had.
SELECT feature, value, count(DISTINCT (tournament_id, match_id)) AS matches, min(match_date) AS first_date
FROM booked_feature_values ANTI JOIN trained_feature_values USING (feature, value)
WHERE NOT finished AND value IS NOT NULL
GROUP BY ALL
