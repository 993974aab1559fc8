"""Connected components of the links between documents."""

from __future__ import annotations

from ..operators.graph import connected_components

__all__ = ["connected_components"]
