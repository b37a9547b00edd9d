"""Table scans with declared schemas, and sinks for the fact tables."""
