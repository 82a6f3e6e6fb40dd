"""Jobs that forecast smoothed traffic counts for each road sensor."""
