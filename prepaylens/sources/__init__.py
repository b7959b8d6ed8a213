"""Readers and writers: the delivered tables, raw tape text, prices and results."""
