"""Inputs: table readers, the roster parser and the tagged-record scanner for raw dump files."""
