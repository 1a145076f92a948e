-- Estimates from the five most similar matches, found by comparing all pairs.
WITH booked AS (
    SELECT tournament_id, match_id, feature, value,
        count(*) / sqrt(sum(count(*) ^ 2) OVER (PARTITION BY tournament_id, match_id, feature)) AS weight
    FROM booked_feature_values WHERE NOT finished AND value IS NOT NULL GROUP BY tournament_id, match_id, feature, value
), trained AS (
    SELECT row_no, feature, value, count(*) / sqrt(sum(count(*) ^ 2) OVER (PARTITION BY row_no, feature)) AS weight
    FROM trained_feature_values WHERE value IS NOT NULL GROUP BY row_no, feature, value
), cosines AS (
    SELECT tournament_id, match_id, row_no, round(sum(booked.weight * trained.weight) / 12, 9) AS cosine
    FROM booked JOIN trained USING (feature, value) GROUP BY ALL
), nearest AS (
    SELECT tournament_id, match_id, label, target, t.content_id, coalesce(cosine, 0) AS similarity,
        row_number() OVER (PARTITION BY tournament_id, match_id, label
            ORDER BY similarity DESC, t.match_date DESC, t.content_id, target) AS place
    FROM match_features m
    JOIN training_labels t ON t.tournament IS DISTINCT FROM m.tournament
    LEFT JOIN cosines USING (tournament_id, match_id, row_no)
    WHERE NOT finished
)
SELECT tournament_id, match_id, label, coalesce(sum(similarity * target) / nullif(sum(similarity), 0), 0) AS estimate,
    list(content_id ORDER BY place) AS neighbours
FROM nearest
WHERE place <= 5
GROUP BY ALL
