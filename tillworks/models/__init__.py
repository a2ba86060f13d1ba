"""Models trained on the retail tables."""
