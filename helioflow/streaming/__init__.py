"""Structured Streaming jobs: topic loaders, running reports and scheduled feed ingest."""
