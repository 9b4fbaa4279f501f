"""Table-level transformations on spectra, points and settings."""
