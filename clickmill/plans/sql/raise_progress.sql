-- uses: purchases
SELECT *, CASE WHEN target_raise > 0 THEN 100 * raised::DOUBLE / target_raise END AS progress_pct,
       CASE WHEN target_raise > 0 THEN raised >= target_raise END AS target_met
FROM (
    SELECT site_id, ts::DATE AS day, coalesce(sum(amount_usd), 0)::DECIMAL(25, 2) AS revenue,
           (sum(revenue) OVER (PARTITION BY site_id ORDER BY day))::DECIMAL(25, 2) AS raised, target_raise
    FROM purchases JOIN websites USING (site_id)
    GROUP BY site_id, day, target_raise
)
