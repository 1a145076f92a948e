-- The cohort facts with what their tags tell.
SELECT f.*,
    coalesce([if(regexp_matches(tag, '^(FMD00|R_F)|_FEMALE_'), 'f', 'm') FOR tag IN tags
        IF regexp_matches(tag, '^([FM]MD00|R_[FM])|_(FE)?MALE_')][1], '') AS gender,
    coalesce([ages[tag] FOR tag IN tags IF ages[tag] IS NOT NULL][1], '') AS age,
    coalesce([tag FOR tag IN tags IF starts_with(tag, 'NCCS_')][1], '') AS nccs,
    coalesce([tag FOR tag IN tags IF list_contains(prices, tag)][1], '') AS price
FROM (SELECT *, string_split(cohort, '|') AS tags FROM midroll_cohort_facts) f,
    (SELECT map(list(term), list(meaning)) AS ages FROM lookups WHERE kind = 'age_tag'),
    (SELECT list(term) AS prices FROM lookups WHERE kind = 'price_tag')
