"""Schemas, readers and committed output tables."""
