"""Readers that turn landed corpora (whole files, dump lines, JSON lines) into tables."""
