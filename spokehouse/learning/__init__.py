"""Models trained on historical data: demand, outages, usage clusters and repairs."""
