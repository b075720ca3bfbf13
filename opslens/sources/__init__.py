"""Scans and sinks: declared-schema readers, landed-file parsers and writers."""
