-- The stream's final alerts equal the first date each user reached tier 4 or 5 as a host.
{{first_tier_reached}}
