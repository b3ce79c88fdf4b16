"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies the operators to whole tables.
"""
