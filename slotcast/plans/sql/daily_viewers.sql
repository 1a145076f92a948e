-- Distinct viewers per day.
SELECT cd AS ds, count(DISTINCT dw_p_id) AS vv, count(DISTINCT dw_p_id) FILTER (tier = 'sub') AS sub_vv,
    vv - sub_vv AS free_vv
FROM tiered_viewing
WHERE cd < DATE '2024-07-01'
GROUP BY cd
