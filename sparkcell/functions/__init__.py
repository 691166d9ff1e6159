"""Column expressions and small distributed helpers shared by the operators."""

from sparkcell.functions.ranking import add_positions
from sparkcell.functions.joins import small_table_bound
from sparkcell.functions.text import strip_whitespace
from sparkcell.functions.lineage import cut_lineage

__all__ = ["add_positions", "small_table_bound",
           "strip_whitespace", "cut_lineage"]
