-- Episodes, movies and clips in one table.
WITH merged AS (
    SELECT DISTINCT contentid AS content_id, showcontentid AS show_id, primarygenre AS genre, title,
        if(origin = 'episode', seasonno, NULL) AS season_no, if(origin = 'episode', channelname, NULL) AS channel,
        premium
    FROM cms_records WHERE origin IN ('episode', 'movie', 'clip') AND NOT deleted
)
SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY show_id, genre, title, season_no, channel, premium) = 1
    AS preferred
FROM merged
