"""Readers and parsers that turn landed tables and vendor payloads into typed tables."""
