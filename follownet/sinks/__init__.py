"""Text-line exports and stored keyed tables."""
