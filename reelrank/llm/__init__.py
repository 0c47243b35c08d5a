"""Operators that prepare text for training language models.

The rest of the library never imports this package. All operators process texts without truncation,
treat null text as empty and replace invalid UTF-8 bytes with U+FFFD. ``queries`` applies each
operator to a directory of input tables.
"""
