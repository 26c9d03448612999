"""Micro-batch jobs that keep silver and its totals current as hits arrive."""
