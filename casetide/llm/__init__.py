"""Text corpus preparation for language model training. Not used by the rest of the library."""
