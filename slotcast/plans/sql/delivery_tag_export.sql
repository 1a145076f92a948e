-- Coarse cohorts as delivery tags, per enabled custom audience.
WITH codes AS (
    SELECT DISTINCT 'C_' || (audience ->> 'groupNumber') || '_' || (audience ->> 'priority') AS custom_code
    FROM (SELECT unnest(try_cast(meaning AS JSON) -> '$.metaData.customCohort.*') AS audience
          FROM lookups WHERE kind = 'targeting' AND term = 'custom')
    WHERE (audience ->> 'enabled')::BOOLEAN IS NOT FALSE
), tokenised AS (
    SELECT *, list_sort([
        {position: rules[n].position, name: rules[n].name,
            text: if(value = rules[n].fallback, value, rules[n].prefix || value)}
        FOR value, n IN [age, price, gender, state, city, platform, nccs]]) AS tokens
    FROM cohort_density CROSS JOIN targeting_rules WHERE level = 'coarse'
)
SELECT age, price, gender, state, city, platform, nccs, custom_code,
    'SSAI::' || array_to_string([token.text FOR token IN tokens], ':') AS tag, reach, density
FROM tokenised, codes
