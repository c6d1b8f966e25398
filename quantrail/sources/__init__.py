"""Readers with declared schemas, validation rules and quarantine outputs."""
