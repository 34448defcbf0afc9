"""Ingestion of provider responses and index lists into typed raw tables."""
