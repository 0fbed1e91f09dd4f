-- The conversions that are purchases.
SELECT * FROM conversion_events WHERE conversion_type = 'presale_participate'
