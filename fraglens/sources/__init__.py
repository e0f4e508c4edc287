"""Readers and writers: alignment records, sample sheet, headers, legacy files, sinks."""
