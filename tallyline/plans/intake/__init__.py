"""Ingestion and profiling of CSV exports and uploads."""
