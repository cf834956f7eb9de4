"""Shared column helpers and skew-safe running totals."""
