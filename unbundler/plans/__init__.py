"""Whole jobs built from the operators, with staging, publishing and restart."""
