-- Declared against tagged gender.
WITH accounts AS (
    SELECT DISTINCT sha256(pid)[:16] AS dw_p_id, coalesce(lower(trim(gender, ' ')), '') AS declared FROM user_accounts
), pairs AS (
    SELECT declared, dw_p_id,
        coalesce([if(regexp_matches(tag, '^(FMD00|R_F)|_FEMALE_'), 'f', 'm') FOR tag IN string_split(cohort, '|')
            IF regexp_matches(tag, '^([FM]MD00|R_[FM])|_(FE)?MALE_')][1], '') AS tagged
    FROM watch_events JOIN accounts USING (dw_p_id) LEFT JOIN text_cohorts ON origin = 'event' AND text = user_segments
)
SELECT declared, tagged, count(*) AS events, count(DISTINCT dw_p_id) AS profiles,
    count(*) / sum(count(*)) OVER (PARTITION BY declared) AS share
FROM pairs
GROUP BY declared, tagged
