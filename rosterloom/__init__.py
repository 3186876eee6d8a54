"""Spark jobs that turn the crawled pages of an athlete directory into clean, typed tables."""

__version__ = "0.1.0"
