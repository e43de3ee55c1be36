"""Readers for the input tables and the nested bodies inside them."""
