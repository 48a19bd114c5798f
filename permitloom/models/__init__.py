"""Models for values that rules cannot derive. Each is trained, saved and applied with Spark."""
