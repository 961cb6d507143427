"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`tillroll.llm.queries`
applies them to the tables of a data folder.
"""
