"""Strategies for joining positions to weather readings, and reports on the join results."""
