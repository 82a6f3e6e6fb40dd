"""Jobs that tune, compare and explain classifiers."""
