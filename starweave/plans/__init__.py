"""Loads, reports and run entry points composed from the operators."""
