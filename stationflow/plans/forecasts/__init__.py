"""The delivered forecast archive and its mapping to stations."""
