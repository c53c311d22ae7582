"""DataFrame operators over flight records, delay reports and lookups."""
