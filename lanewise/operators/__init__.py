"""Batch operators over recorded telemetry: reports, windows, proximity, features, experiments."""
