SELECT * FROM ${screen_feed_to_alerts}
