"""Readers, landing writers, table sinks, catalog setup and the run log."""
