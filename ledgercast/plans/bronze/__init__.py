"""Bronze layer: raw exports stored as unmodified strings, and their data quality audits."""
