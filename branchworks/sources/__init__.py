"""Declared table schemas and readers; CSV export options."""
