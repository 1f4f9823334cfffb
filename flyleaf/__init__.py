"""Flyleaf separates editorial boilerplate from body text in an archive of plain-text books."""

__version__ = "0.1.0"
