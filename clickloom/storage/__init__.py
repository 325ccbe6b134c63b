"""Storage utilities for job outputs and intermediate tables."""
