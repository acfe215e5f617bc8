"""Spatial analyses of aircraft relative to cities, airports and other aircraft."""
