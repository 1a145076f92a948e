-- The different training rows, each with a number and how often it occurs.
SELECT *, row_number() OVER () AS row_no
FROM (SELECT *, count(*) AS copies FROM training_matches GROUP BY ALL)
