"""Evaluation of stored predictions against actual outcomes, plus dashboards and health checks."""
