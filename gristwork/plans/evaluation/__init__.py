"""Jobs that evaluate predictions logged by external classifiers."""
