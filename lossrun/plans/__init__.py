"""Compositions of the operators: the two exhibits, their summaries and diagnostics."""
