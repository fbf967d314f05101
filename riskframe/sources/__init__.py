"""Data I/O: schema definitions, CSV and JSON records, and versioned outputs."""
