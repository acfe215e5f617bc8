"""Data quality reports for the feeds and archives."""
