"""DataFrame transformations for any table of keyed time series."""
