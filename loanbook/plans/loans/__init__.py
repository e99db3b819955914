"""Individual statement components, computed separately for every loan."""
