"""Warehouse business logic as DataFrame transformations. This package does not publish tables."""
