"""Data input and output: tables, message feeds, sinks and working directories."""
