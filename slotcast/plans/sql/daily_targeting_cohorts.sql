-- Reach per day and fine cohort, with the coarse cohort it lies in.
WITH refined AS (
    SELECT cd, reach, rules, [
        CASE WHEN rules[n].mapping[value] IS NULL THEN rules[n].fallback WHEN n = 1 THEN rules[n].mapping[value]
            ELSE value END
        FOR value, n IN [age, price, gender, state, city, platform, nccs]] AS fine
    FROM decoded_cohort_facts CROSS JOIN targeting_rules
    WHERE platform IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
)
SELECT cd, fine, [coalesce(rules[n].mapping[value], rules[n].fallback) FOR value, n IN fine] AS coarse,
    sum(reach) AS reach
FROM refined
GROUP BY ALL
