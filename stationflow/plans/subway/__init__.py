"""Subway disruptions and alerts as hourly context for bike stations."""
