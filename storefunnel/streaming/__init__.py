"""Streaming jobs that keep the cleaned table and funnel reports current as events arrive."""
