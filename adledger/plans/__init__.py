"""Warehouse models: staging, marts, answers, diagnostics, checks and jobs."""
