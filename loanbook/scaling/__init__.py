"""Utilities that keep ordered operations, joins and iterative algorithms parallel under skew."""
