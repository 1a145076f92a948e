-- Vocabulary indexes and counts per booking and feature.
WITH vocabulary AS (
    SELECT feature, word, row_number() OVER (PARTITION BY feature ORDER BY sum(copies) DESC, word)::INT AS index
    FROM (SELECT *, if(feature = 'tournament_name' AND value LIKE '%world cup%', 'world cup', value) AS word
          FROM trained_feature_values)
    WHERE word != '<unk>'
    GROUP BY feature, word
), plain AS (
    SELECT tournament_id, match_id, b.feature,
        (SELECT count(*) + 1 FROM vocabulary WHERE feature = b.feature)::INT AS width,
        list(coalesce(index, 0) ORDER BY slot) AS indexes
    FROM booked_feature_values b
    LEFT JOIN vocabulary v ON v.feature = b.feature
        AND word = if(b.feature = 'tournament_name' AND value LIKE '%world cup%', 'world cup', value)
    GROUP BY tournament_id, match_id, b.feature
), crossed AS (
    SELECT tournament_id, match_id, 'cross_' || b.feature, a.width * b.width * c.width,
        [(a.indexes[1] * b.width + b.indexes[1]) * c.width + c.indexes[1]]
    FROM plain a JOIN plain b USING (tournament_id, match_id) JOIN plain c USING (tournament_id, match_id)
    WHERE a.feature = 'if_contain_home_team' AND b.feature IN ('match_stage', 'match_type', 'vod_type')
      AND c.feature = 'tournament_type'
)
SELECT *, [len([one FOR one IN indexes IF one = n])::INT FOR n IN range(width)] AS counts
FROM (FROM plain UNION ALL FROM crossed)
