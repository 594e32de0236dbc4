"""Whole jobs: lake-level inputs to finished tables."""
