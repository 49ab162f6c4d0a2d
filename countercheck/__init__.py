"""Reconcile KPI facts between a legacy system and its replacement using Spark."""
