SELECT * FROM latest_region_hits
