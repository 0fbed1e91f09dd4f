SELECT *, count(*) OVER (PARTITION BY domain) > 1 AS domain_clash
FROM (
    SELECT *, false AS is_new FROM websites
    UNION ALL
    SELECT * EXCLUDE (line_no), true FROM website_feed ANTI JOIN websites USING (site_id)
    WHERE site_id IS NOT NULL AND length(name) <= 100 AND length(domain) <= 255
      AND coalesce(length(token_symbol), 0) <= 10 AND coalesce(length(category), 0) <= 50
    QUALIFY line_no = min(line_no) OVER (PARTITION BY site_id)
)
