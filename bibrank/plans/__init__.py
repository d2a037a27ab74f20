"""Whole jobs composed from the operators, and ready-made jobs over a folder of tables."""
