"""Transformations and queries over statements, with one package per subject area.

Modules contain DataFrame-to-DataFrame transformations that use exact decimals. Each package's
``queries`` module applies them to an archive directory and casts the decimals to doubles.
"""
