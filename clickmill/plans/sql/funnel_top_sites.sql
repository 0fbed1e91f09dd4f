-- uses: conversion_funnel
SELECT row_number() OVER (ORDER BY visitors DESC, site_id)::INT AS rank, site_id, site_name AS name,
       visitors, registrations, conversions,
       coalesce((20000 * registrations + visitors) // nullif(2 * visitors, 0) / 100, 0) AS registration_rate,
       coalesce((20000 * conversions + registrations) // nullif(2 * registrations, 0) / 100, 0) AS conversion_rate
FROM conversion_funnel
QUALIFY rank <= 5
