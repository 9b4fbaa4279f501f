"""Spark-native preparation of infrared spectral series.

The library loads spectra in bulk (two-column CSV files, stored wide matrices
and binary instrument exports), aligns them on a shared wavenumber grid, labels
each spectrum with its acquisition time or sweep potential, subtracts a
background, thins or crops the series and writes the results.  Every step is a
DataFrame transformation that handles many runs in one job.

Subpackages:

* ``functions`` - column expressions (rounding, binning, grammars, natural order)
* ``sources``   - readers that turn raw tables or files into spectra and points
* ``operators`` - table-level transformations (align, label, correct, select, ...)
* ``sinks``     - CSV and Parquet writers
* ``plans``     - end-to-end jobs over a folder of tables
* ``streaming`` - incremental versions of the ingest jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
