"""Analyses of the weather archive."""
