"""Readers, landing writers, raw partition loads and envelope flattening."""
