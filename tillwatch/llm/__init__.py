"""Text corpus preprocessing for language model training.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
