"""Training-data preparation: deduplication, decontamination, filtering,
tokenization and scoring of document tables.

The modules hold one operator each; ``jobs`` applies them to the tables of a
folder.  Nothing else in the library imports this subpackage.
"""
