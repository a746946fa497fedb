"""Readers and writers: table scans, request decoding, exports and snapshots."""
