-- Sales per area and play. Lines of an unknown station or play are left out.
WITH station_sales AS (
    -- Summing first keeps a busy station from crowding one task of the join.
    SELECT
        cs_s_fk,
        cs_cp_fk,
        count(*) AS n_lines,
        sum(cs_ticket_mark) AS tickets,
        sum(cs_ticket_price) AS sales
    FROM cs_fact
    GROUP BY cs_s_fk, cs_cp_fk
)
SELECT
    s_province,
    cp_play_mode,
    sum(n_lines) AS n_lines,
    sum(tickets) AS tickets,
    sum(sales) AS sales
FROM station_sales
JOIN dim_station ON s_pk = cs_s_fk
JOIN dim_play ON cp_pk = cs_cp_fk
GROUP BY s_province, cp_play_mode
ORDER BY s_province, cp_play_mode
