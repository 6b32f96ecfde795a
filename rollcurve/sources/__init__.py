"""Readers for the input tables, the product and catalog CSV files, and the vendor's contract files."""
