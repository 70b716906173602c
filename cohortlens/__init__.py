"""Spark jobs that turn messy assessment records into a governed model and a peer benchmark."""

__version__ = "0.1.0"
