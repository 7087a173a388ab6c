"""Data sources and sinks: raw tables, CSV deliveries, the warehouse and databases."""
