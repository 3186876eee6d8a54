"""Metrics for the analytics app, by weight class, stat and athlete."""
