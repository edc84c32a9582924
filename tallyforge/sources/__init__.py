"""Readers and writers: input tables, raw file formats, supplied weights and job outputs."""
