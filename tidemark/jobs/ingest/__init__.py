"""Ingestion of raw text into typed tables."""
