"""Structured Streaming jobs: feed ingestion and reconciliation as files land, delivery-driven release."""
