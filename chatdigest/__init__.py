"""Summarise, index, answer and analyse group-chat messages on Apache Spark."""

__version__ = "0.1.0"
