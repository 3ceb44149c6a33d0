"""Readers and writers for input tables, uploaded files, warehouse tables, persisted results and models."""
