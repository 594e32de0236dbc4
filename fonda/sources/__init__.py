"""Readers: raw input tables, lake datasets, message decoding and listing
normalisation."""
