"""Reusable relational building blocks: version picks, quantiles, encodings, as-of history, metrics, PSI, histograms."""
