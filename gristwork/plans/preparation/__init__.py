"""Individual preprocessing steps: missing values, outliers, scaling, sampling, balancing and feature selection."""
