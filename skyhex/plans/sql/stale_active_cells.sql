SELECT * FROM stale_traffic
