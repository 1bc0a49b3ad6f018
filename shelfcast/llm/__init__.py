"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. ``jobs`` runs each operator on a directory of input tables.
"""

from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
