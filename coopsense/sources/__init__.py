"""Readers and writers: raw exports, stored tables, sinks and saved models."""
