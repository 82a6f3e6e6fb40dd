"""Jobs that encode raw flights and accidents as numeric feature tables."""
