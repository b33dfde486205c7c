"""The warehouse models as plain DataFrame transformations: staging, hourly, marts, history."""
