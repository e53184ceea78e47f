"""Platform cost reporting."""
