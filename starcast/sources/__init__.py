"""Readers and writers for input files, deliveries, outputs and stored tables."""
