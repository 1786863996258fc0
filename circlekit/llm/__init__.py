"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface of its own;
:mod:`circlekit.llm.queries` applies them to whole tables.
"""
