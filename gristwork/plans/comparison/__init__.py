"""Jobs that compare preprocessing approaches by the performance of probe classifiers on their output."""
