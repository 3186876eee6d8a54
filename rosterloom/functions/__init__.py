"""Column functions for cleaning text and parsing numbers, win-loss-draw records and HTML."""
