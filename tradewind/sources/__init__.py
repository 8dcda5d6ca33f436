"""Readers and decoders: vendor payloads, paged reports, staged files and load windows."""
