"""Exports, imports, handoff packages and retention."""
