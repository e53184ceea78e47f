"""Snapshots of the station network from the latest polls."""
