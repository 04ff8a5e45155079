"""Idempotent batch jobs that load, rebuild and repair warehouse tables."""
