"""Readers, parsers and validating loaders."""
