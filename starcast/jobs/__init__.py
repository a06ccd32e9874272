"""Idempotent batch jobs that read files and publish outputs."""
