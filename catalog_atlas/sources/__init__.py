"""Readers and writers: input tables, landed API pages and snapshot tables."""
