"""Batch jobs that read input, apply operators and publish outputs."""
