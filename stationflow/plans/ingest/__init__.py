"""Ingestion of archived feed files into the bronze, silver and live tables."""
