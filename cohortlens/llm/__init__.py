"""Training-data operators: text and vector search, scoring, filtering, deduplication, mixing, packing."""
