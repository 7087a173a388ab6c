"""Instagram and TikTok performance analytics on Spark: builds data marts and reports from raw exports."""
