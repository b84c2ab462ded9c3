"""Preparation of text corpora for language-model training.

One module per operation; ``jobs`` applies each of them to the tables of a data
folder. Intermediate tables live in the shared folder of the cluster, see
:func:`cuppa.llm.shared.staged`.
"""
