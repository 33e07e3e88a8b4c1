"""Whole jobs: read a data folder, chain operators, and return or write results."""
