"""Checkpointed streaming ingest of emission cube deliveries."""
