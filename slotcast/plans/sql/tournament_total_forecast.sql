-- Match forecasts summed per tournament.
SELECT tournament_id, season_name, count(*) AS matches, sum(inventory)::BIGINT AS inventory,
    sum(preroll_inventory)::BIGINT AS preroll_inventory, sum(reach)::BIGINT AS summed_reach,
    avg(reach / nullif(mean_reach_rate, 0)) AS tournament_reach
FROM upcoming_match_totals
GROUP BY tournament_id, season_name
