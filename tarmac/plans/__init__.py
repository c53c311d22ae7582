"""Multi-step jobs that store tables: the flight table, current records, exports and models."""
