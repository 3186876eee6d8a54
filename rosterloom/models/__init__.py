"""Models that impute missing values in the athlete table, each evaluated against a simple baseline."""
