-- Next-day errors, by running the recurrence for every group on every day.
WITH RECURSIVE days AS (
    SELECT cd, sum(ad_time) AS total, row_number() OVER (ORDER BY cd) AS day FROM cohort_rollup GROUP BY cd
), shares AS (
    SELECT attribute, member, day, sum(ad_time / total) AS share
    FROM (SELECT *, to_json([country, platform, city, state, language, gender, age, nccs, price])::VARCHAR AS "all"
          FROM cohort_rollup)
    UNPIVOT (member FOR attribute IN ("all", country, platform, city, state, language, gender, age, nccs, price))
    JOIN days USING (cd)
    GROUP BY ALL
), steps AS (
    SELECT attribute, member, alpha_tenths::INT AS alpha_tenths, 0 AS day, 0::DOUBLE AS level, 0::DOUBLE AS miss
    FROM (SELECT DISTINCT attribute, member FROM shares), range(1, 10) r(alpha_tenths)
    UNION ALL
    SELECT p.attribute, p.member, alpha_tenths, p.day + 1,
        level + if(p.day = 0, 1, alpha_tenths / 10) * (coalesce(share, 0) - level), abs(level - coalesce(share, 0))
    FROM steps p LEFT JOIN shares s ON s.attribute = p.attribute AND s.member = p.member AND s.day = p.day + 1
    WHERE p.day < (SELECT count(*) FROM days)
), errors AS (
    SELECT attribute, alpha_tenths, count(DISTINCT day) AS days,
        sum(miss * total) / (SELECT sum(total) FROM days WHERE day > 15) AS error
    FROM steps JOIN days USING (day) WHERE day > 15 GROUP BY attribute, alpha_tenths
)
SELECT * REPLACE (if(error < 1e-12, 0, error) AS error) FROM errors
