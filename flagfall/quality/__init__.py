"""Data quality tests and audits for landed files and warehouse layers."""
