"""Readers and writers for input tables, delimited text, zip archives, published results and scratch tables."""
