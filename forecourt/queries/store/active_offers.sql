SELECT * EXCLUDE (attributes) FROM offers WHERE is_active
