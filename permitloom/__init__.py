"""Spark jobs that convert building permit sheets into batched CRM leads with assigned owners."""

__version__ = "0.1.0"
