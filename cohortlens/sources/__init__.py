"""Reading raw sources as text and storing model tables."""
