"""Readers and writers: the product feed, landed API pages, filter picks and the catalogue tables."""
