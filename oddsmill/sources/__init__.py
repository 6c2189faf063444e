"""Table storage locations and loading of external files as tables."""
