"""Readers and writers for input tables, landed sheet files, JSON bodies and output tables."""
