WITH members AS (
    SELECT user_id, site_id, date_trunc('week', ts)::DATE AS cohort_week FROM user_registrations
), events AS (
    SELECT user_id, ts, false AS bought, NULL AS amount_usd FROM clickstream_events
    UNION ALL SELECT user_id, ts, conversion_type = 'presale_participate', amount_usd FROM conversion_events
), activity AS (
    SELECT *, ((date_trunc('week', ts)::DATE - cohort_week) // 7)::INT AS week_no
    FROM events JOIN members USING (user_id)
    WHERE user_id <> '' AND ts >= cohort_week
), weeks AS (
    SELECT site_id, cohort_week, week_no FROM activity UNION SELECT site_id, cohort_week, 0 FROM members
)
SELECT site_id, cohort_week, week_no, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (bought) AS buyers,
       coalesce(sum(amount_usd) FILTER (bought), 0)::DECIMAL(25, 2) AS revenue,
       100 * active_users / cohort_users AS retention_pct
FROM weeks
JOIN (SELECT site_id, cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL) USING (site_id, cohort_week)
LEFT JOIN activity USING (site_id, cohort_week, week_no)
GROUP BY 1, 2, 3, 4
