"""Engagement, publishing pattern and audience sentiment analyses built on the data marts."""
