"""Utilities that keep work evenly distributed across tasks when keys are skewed."""
