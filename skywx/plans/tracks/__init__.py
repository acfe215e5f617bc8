"""Analyses of individual flight tracks."""
