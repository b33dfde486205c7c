"""Reports on demand, downtime, fleets, weather, feed health and rebalancing."""
