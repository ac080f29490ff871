"""Intermediate tables in the shared checkpoint folder."""

from playstar.session import stored

__all__ = ["stored"]
