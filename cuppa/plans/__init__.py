"""Composed jobs: the typed-table catalog, named jobs over a landing folder and batch runs."""
