"""Ingest folders of diagnostic CSV exports into stored datasets of named sections."""
