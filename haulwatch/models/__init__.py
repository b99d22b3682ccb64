"""Models trained on and applied to the fleet's own data."""
