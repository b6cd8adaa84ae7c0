"""Audit logging, job telemetry and source feed diagnostics."""
