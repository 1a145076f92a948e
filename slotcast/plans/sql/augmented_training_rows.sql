-- Labelled training rows in both orders, with masked copies of knockouts.
WITH copied AS (
    SELECT *, unnest(range(copies)) AS copy FROM training_labels
), variants AS (
    SELECT content_id, ordering, masked, label, target,
        [if(ordering = 'ascending', list_sort(one, 'ASC', 'NULLS FIRST'),
            list_sort(one, 'DESC', 'NULLS LAST')) FOR one IN [
            [if(name LIKE '%world cup%', 'world cup', name) FOR name IN tournament_name],
            if(masked, ['<unk>'], if_contain_home_team),
            if(masked, ['<unk>', '<unk>'], teams),
            if(masked, ['AS', 'AS'], continents),
            teams_tier]] AS lists
    FROM copied, (VALUES ('ascending'), ('descending')) o(ordering), (VALUES (false), (true)) m(masked)
    WHERE NOT masked OR match_stage IN (['semi-final'], ['final'])
)
SELECT * EXCLUDE (lists), lists[1] AS tournament_name, lists[2] AS if_contain_home_team, lists[3] AS teams,
    lists[4] AS continents, lists[5] AS teams_tier
FROM variants
