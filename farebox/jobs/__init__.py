"""Jobs of (spark, feed folder) that answer one question each."""
