"""Data delivery jobs: publishing, enrichment, export and validation."""
