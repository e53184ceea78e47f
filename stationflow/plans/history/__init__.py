"""Cleaned poll history, derived gold tables and full-history reports."""
