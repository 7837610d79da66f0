"""Readers and writers for exports, CSV, JSON, databases, catalog tables and versioned tables."""
