-- Finished focal matches that the training table lacks.
SELECT *
FROM match_features
WHERE finished AND EXISTS (FROM lookups WHERE kind = 'focal' AND contains(tournament, term))
  AND match_date::VARCHAR NOT IN (SELECT term FROM lookups WHERE kind = 'excluded_day')
  AND content_id NOT IN (SELECT content_id FROM training_matches)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY tournament_id, match_id) = 1
