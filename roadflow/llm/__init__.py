"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
:mod:`roadflow.llm.queries` applies them to whole table folders.
"""
