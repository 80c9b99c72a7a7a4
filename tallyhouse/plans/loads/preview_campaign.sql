SELECT * EXCLUDE (too_long) FROM @mapped_campaign
