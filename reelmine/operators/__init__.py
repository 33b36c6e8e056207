"""Data mining operators, implemented as DataFrame transformations."""
