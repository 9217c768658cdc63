"""Fitted models as small values that tasks apply to one batch of rows at a time."""
