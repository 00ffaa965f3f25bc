"""Funnel analytics for online-store event logs, built on Spark DataFrames.

Raw view, cart and purchase events are cleaned into a Parquet table, then
analysed: conversion by category, view-to-cart conversion by price band with
error bounds, cart abandonment and brand engagement. Every result is a
DataFrame ready to export or chart.

Packages:

* :mod:`storefunnel.sources` reads and writes event tables, CSV text and reports;
* :mod:`storefunnel.functions` holds the column expressions (bands, rates, errors);
* :mod:`storefunnel.operators` holds cleaning, the funnel aggregate, ranking,
  the analyses, chart reports, quality checks and a heavy-hitter sketch;
* :mod:`storefunnel.plans` runs them over a folder of store tables;
* :mod:`storefunnel.streaming` keeps cleaned tables and reports current as events arrive.
"""

__version__ = "0.1.0"
