"""Weather cells, archived forecasts and observations, and their point-in-time joins."""
