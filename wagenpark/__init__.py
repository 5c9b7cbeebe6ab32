"""Wagenpark: a Spark warehouse for a national vehicle register and the electrification of its fleet."""

__version__ = "0.1.0"
