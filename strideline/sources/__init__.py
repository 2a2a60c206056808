"""Readers for landed payloads and stored tables, always with declared schemas."""
