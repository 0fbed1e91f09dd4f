-- The accepted click messages in the shape of stored clicks, timed by their arrival.
-- uses: well_formed_clicks
SELECT * REPLACE (received_at AS ts, coalesce(site_id, 0) AS site_id) FROM well_formed_clicks WHERE accepted
