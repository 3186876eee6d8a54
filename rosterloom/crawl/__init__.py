"""The crawler, and jobs that analyze its logs to plan future fetches and detect failures."""
