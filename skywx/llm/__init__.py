"""Corpus preprocessing for language model training: filtering, scanning, deduplication and sequence packing.

Nothing else in the library depends on this package.
"""

from skywx.session import register_module_by_value

register_module_by_value(__name__)
