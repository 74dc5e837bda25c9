"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
`touchline.llm.jobs` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
