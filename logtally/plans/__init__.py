"""Whole jobs and reports built from the operators, one function per report."""
