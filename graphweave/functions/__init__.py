"""Column helpers shared by operators and graph plans."""

from graphweave.functions.ids import node_id
from graphweave.functions.text import collapse_text_form

__all__ = ["node_id", "collapse_text_form"]
