"""Structured Streaming versions of the ingestion, batching, retraining and scoring jobs."""
