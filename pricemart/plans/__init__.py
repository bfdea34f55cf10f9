"""Runs that compose the operators: refreshes and the named jobs."""
