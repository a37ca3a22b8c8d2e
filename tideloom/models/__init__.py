"""Numerical routines that run on a single aggregated time series within a Spark task.

Spark handles cleaning, aggregation, feature engineering, partitioning and scoring. This package contains only
the steps that are sequential within a series: the recurrences and the boosting loop.
"""
