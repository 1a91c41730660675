"""Operations for building language-model training data out of crawled text.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a source folder.  Nothing else in the library imports this
subpackage.
"""
