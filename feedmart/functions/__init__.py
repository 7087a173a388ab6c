"""Column expressions for parsing, dates, ratios, engagement and sentiment."""
