"""Readers and writers: raw platform inputs and the stored tables."""
