"""Column expressions used across the loads, checks and models."""
