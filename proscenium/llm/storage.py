"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from proscenium.session import stored

__all__ = ["stored"]
