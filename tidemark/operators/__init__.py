"""DataFrame operators: ordered scans, versioned tables, keyed tables."""
