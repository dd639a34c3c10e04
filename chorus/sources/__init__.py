"""Readers and writers: tables, the raw message stream, lookup files, stores."""
