"""Keeping intermediate tables."""

from geoheat.session import stored

__all__ = ["stored"]
