"""Iterative graph analyses of connectivity between cities and locations."""
