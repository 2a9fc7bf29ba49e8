"""Models trained on station readings."""
