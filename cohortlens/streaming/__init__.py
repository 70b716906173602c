"""Incremental and streaming upkeep of the staged events, the fact, the learner dimension and the mart."""
