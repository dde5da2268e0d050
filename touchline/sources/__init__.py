"""Readers and writers: raw provider inputs, layer tables, API envelopes."""
