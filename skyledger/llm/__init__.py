"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Each operator is a module whose functions take and return DataFrames. ``reports`` applies them to a data directory.
"""
