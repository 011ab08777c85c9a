WITH earlier AS (${negative_fva_items -1}), latest AS (${negative_fva_items})
SELECT portfolio_id, item,
       CASE WHEN earlier.rank IS NULL THEN 'new' WHEN latest.rank IS NULL THEN 'left'
            ELSE 'stayed' END AS status,
       earlier.rank AS previous_rank, latest.rank AS current_rank,
       earlier.fva_3m AS previous_fva_3m, latest.fva_3m AS current_fva_3m
FROM earlier FULL JOIN latest USING (portfolio_id, item)
